-- uses: runs_with_hours, stamped_snapshots
SELECT line, hour_end,
    date_diff('minute', start_time, hour_end) AS since_start,
    if(since_start < 60, since_start,
        greatest(0, least(60, date_diff('minute', hour_end - INTERVAL 1 HOUR, count_until)))
    ) AS off_minutes,
    greatest(0, date_diff('minute',
        greatest(start_time, hour_end - INTERVAL 1 HOUR), least(hour_end, count_until)
    )) AS overlap_minutes
FROM runs_with_hours
JOIN (SELECT DISTINCT hour_end FROM stamped_snapshots)
    ON hour_end BETWEEN first_hour_end AND last_hour_end
WHERE job = 0
