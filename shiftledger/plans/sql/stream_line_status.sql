-- uses: merge_job_run_changes
SELECT line, job, start_time, finish_time,
    CASE WHEN finish_time IS NOT NULL THEN 'between_jobs' WHEN job = 0 THEN 'off' ELSE 'running' END
        AS status,
    run_rate * pack_size / 60 AS scheduled_rate
FROM merge_job_run_changes
LEFT JOIN job_plan USING (job)
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY start_time DESC, job DESC, finish_time DESC NULLS LAST
) = 1
