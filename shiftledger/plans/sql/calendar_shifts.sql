-- uses: break_calendar
WITH listed AS (
    SELECT * REPLACE (coalesce(valid_from, TIMESTAMP '0002-01-01') AS valid_from)
    FROM shift_calendar
    UNION
    SELECT plant_id, TIMESTAMP '0001-01-01', shift, 8 * shift - 8, unnest([1, 2]),
        unnest([epoch(break1), epoch(break2)])::INTEGER // 60,
        unnest([break1_minutes, break2_minutes])
    FROM plant_lines, break_calendar
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY plant_id ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT plant_id, valid_from FROM listed)
), days AS (
    SELECT unnest(generate_series(min(day) - 2, max(day) + 2, INTERVAL 1 DAY)) AS day
    FROM (
        SELECT t_stamp::DATE AS day FROM line_hours
        UNION SELECT report_from FROM plant_lines
        UNION SELECT transdate FROM time_log
        UNION SELECT now_utc::DATE + unnest([-1, 1]) FROM clock_readings
        UNION SELECT DATE '2024-01-31'
    )
), daily AS (
    SELECT plant_id, valid_from, shift, day + to_hours(start_hour) AS opens,
        list(
            {start: day + to_minutes(break_start_minute), minutes: break_minutes}
            ORDER BY break_no NULLS FIRST, break_start_minute, break_minutes
        ) FILTER (break_start_minute + break_minutes IS NOT NULL) AS breaks
    FROM listed, days
    GROUP BY plant_id, valid_from, shift, opens
)
SELECT plant_id, greatest(opens, valid_from)::DATE AS shift_date, shift,
    greatest(opens, valid_from) AS shift_start, least(closes, valid_to) AS shift_end,
    coalesce(breaks, []) AS breaks
FROM (
    SELECT *, lead(opens) OVER (PARTITION BY plant_id, valid_from ORDER BY opens) AS closes
    FROM daily
)
JOIN periods USING (plant_id, valid_from)
WHERE closes IS NOT NULL AND greatest(opens, valid_from) < least(closes, valid_to)
