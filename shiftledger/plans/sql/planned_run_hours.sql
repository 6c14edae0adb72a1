-- uses: runs_by_shift, least_counters
WITH touched AS (
    SELECT r.*, p.duration, p.pack_size, p.run_rate * p.pack_size AS per_hour, c.hour_end,
        c.hour_end - INTERVAL 1 HOUR AS hour_start,
        date_trunc('second', r.start_time) AS s,
        date_trunc('second', r.finish_time) AS f,
        date_trunc('second', r.setup_end) AS e
    FROM runs_by_shift AS r
    JOIN job_plan AS p USING (job)
    JOIN least_counters AS c USING (line, shift_date, shift)
    WHERE c.hour_end BETWEEN r.first_hour_end AND r.last_hour_end
)
SELECT *,
    CASE
        WHEN date_diff('minute', start_time, hour_end) < 60 AND active_time BETWEEN 60 AND 3600
            THEN date_diff('minute', start_time, finish_time)
        WHEN date_diff('minute', start_time, hour_end) < 60
            THEN date_diff('minute', start_time, hour_end)
        ELSE least(60, date_diff('minute', hour_start, count_until))
    END AS job_minutes,
    CASE
        WHEN s > hour_start AND e < hour_end THEN date_diff('second', s, e)
        WHEN s > hour_start THEN date_diff('second', s, hour_end)
        WHEN e > hour_end THEN 3600
        WHEN e > f THEN date_diff('second', hour_start, f)
        WHEN e > hour_start THEN date_diff('second', hour_start, e)
        ELSE 0
    END AS setup_seconds,
    greatest(0, date_diff('minute', greatest(s, hour_start), least(hour_end, count_until)))
        AS overlap_minutes,
    if(e IS NULL, 0,
        greatest(0, date_diff('second', greatest(s, hour_start), least(hour_end, count_until, e)))
    ) AS overlap_setup_seconds
FROM touched
