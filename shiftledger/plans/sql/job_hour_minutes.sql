-- uses: planned_run_hours
SELECT line, job, start_time, finish_time, hour_end, job_minutes, per_hour / 60 AS scheduled_rate
FROM planned_run_hours
