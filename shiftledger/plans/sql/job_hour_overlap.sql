-- uses: planned_run_hours
SELECT line, job, start_time, finish_time, hour_end,
    overlap_minutes AS job_minutes,
    overlap_setup_seconds / 60 AS setup_minutes,
    per_hour / 60 AS scheduled_rate
FROM planned_run_hours
