-- uses: planned_run_hours, hourly_counters, warehouse_hourly
WITH schedule AS (
    SELECT line, hour_end,
        min(duration) AS duration,
        sum(job_minutes)::BIGINT AS total_running,
        sum(job_minutes * per_hour) / 3600 AS sch_bottles_per_minute,
        count(*) AS number_of_jobs,
        max(start_time) AS start_time,
        max(setup_end) AS setup_date,
        if(sum(setup_seconds) > 0, sum(if(job <> 0, setup_seconds, 0)), 0) / 60 AS time_sch_setup
    FROM planned_run_hours
    GROUP BY line, hour_end
)
SELECT line, c.shift_date, c.shift, hour_end, c.hour,
    s.* EXCLUDE (line, hour_end),
    c.* EXCLUDE (line, shift_date, shift, hour_end, hour, actual_rate, is_24_7),
    60 AS total, c.actual_rate, coalesce(w.warehouse, 0) AS warehouse, c.is_24_7
FROM schedule AS s
JOIN hourly_counters AS c USING (line, hour_end)
LEFT JOIN warehouse_hourly AS w USING (line, hour_end)
