-- uses: planned_run_hours
SELECT line, job, start_time, finish_time, hour_end, setup_end, setup_seconds / 60 AS setup_minutes
FROM planned_run_hours
