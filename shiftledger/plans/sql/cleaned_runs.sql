-- uses: merge_job_run_changes
SELECT * EXCLUDE (last_change_id)
FROM merge_job_run_changes
WHERE finish_time IS NULL OR finish_time >= start_time
QUALIFY row_number() OVER (
    PARTITION BY job, line, start_time
    ORDER BY finish_time DESC NULLS LAST, setup_time DESC NULLS LAST, active_time DESC NULLS LAST
) = 1
