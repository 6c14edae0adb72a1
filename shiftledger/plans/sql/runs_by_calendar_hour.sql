-- uses: runs_with_hours, least_counters, calendar_shifts
WITH placed AS (
    SELECT r.* REPLACE (c.hour_end AS first_hour_end, c.hour_end AS last_hour_end),
        c.shift_date, c.shift, s.breaks, start_time + to_minutes(setup_time) AS plain_end
    FROM runs_with_hours AS r
    JOIN plant_lines AS l USING (line)
    JOIN least_counters AS c USING (line)
    JOIN calendar_shifts AS s
        ON s.plant_id = l.plant_id AND c.hour_end > s.shift_start AND c.hour_end <= s.shift_end
    WHERE c.hour_end BETWEEN r.first_hour_end AND r.last_hour_end
)
SELECT *,
    plain_end + to_minutes(coalesce(
        list_filter(breaks, lambda b: b.start BETWEEN start_time AND plain_end)[1].minutes,
        date_diff('minute', start_time, list_filter(
            list_transform(breaks, lambda b: b.start + to_minutes(b.minutes)),
            lambda break_end: break_end BETWEEN start_time AND plain_end
        )[1]),
        0
    )) AS setup_end
FROM placed
