SELECT *, NULL::BIGINT AS last_change_id
FROM job_runs
ANTI JOIN job_run_changes USING (job, line, start_time)
UNION ALL
SELECT job, line, start_time, finish_time, setup_time, active_time, change_id
FROM job_run_changes
QUALIFY row_number() OVER (PARTITION BY job, line, start_time ORDER BY change_id DESC) = 1
    AND op <> 'delete'
