-- uses: runs_with_hours, break_calendar
SELECT r.*, b.shift,
    start_time + to_minutes(setup_time) AS plain_end,
    shift_date + break1 + to_minutes(break1_minutes) AS break1_end,
    shift_date + break2 + to_minutes(break2_minutes) AS break2_end,
    shift_date + break3 + to_minutes(break3_minutes) AS break3_end,
    plain_end + to_minutes(CASE
        WHEN shift_date + break1 BETWEEN start_time AND plain_end THEN break1_minutes
        WHEN shift_date + break2 BETWEEN start_time AND plain_end THEN break2_minutes
        WHEN shift_date + break3 BETWEEN start_time AND plain_end THEN break3_minutes
        WHEN break1_end BETWEEN start_time AND plain_end
            THEN date_diff('minute', start_time, break1_end)
        WHEN break2_end BETWEEN start_time AND plain_end
            THEN date_diff('minute', start_time, break2_end)
        WHEN break3_end BETWEEN start_time AND plain_end
            THEN date_diff('minute', start_time, break3_end)
        ELSE 0
    END) AS setup_end
FROM (
    SELECT *,
        CAST(unnest(generate_series(date_trunc('day', start_time), last_hour_end, INTERVAL 1 DAY))
            AS DATE) AS shift_date
    FROM runs_with_hours
    WHERE first_hour_end <= last_hour_end
) AS r
JOIN break_calendar AS b
    ON first_hour_end <= shift_date + to_hours(8 * b.shift)
    AND last_hour_end > shift_date + to_hours(8 * b.shift - 8)
