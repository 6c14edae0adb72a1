-- uses: runs_in_finished_hours as runs_with_hours, plant_calendar_report
WITH clocks AS (
    SELECT DISTINCT plant_id, now_utc, zone, timezone(zone, timezone('UTC', now_utc)) AS as_of
    FROM clock_readings
    JOIN plant_zones USING (plant_id)
), running AS (
    SELECT k.*, shift_date, shift, shift_start, shift_end,
        timezone('UTC', timezone(zone, shift_start)) AS shift_start_utc,
        timezone('UTC', timezone(zone, shift_end)) AS shift_end_utc,
        date_sub('minute', shift_start_utc, now_utc) AS elapsed_minutes
    FROM clocks AS k
    JOIN calendar_shifts AS s
        ON s.plant_id = k.plant_id AND as_of >= shift_start AND as_of < shift_end
)
SELECT k.plant_id, l.line, k.* EXCLUDE (plant_id), count(c.hour_end) AS hours,
    coalesce(sum(COLUMNS(['scheduled_bottles', 'warehouse_bottles', 'off_time'])), 0)::BIGINT
FROM running AS k
JOIN plant_lines AS l USING (plant_id)
LEFT JOIN shift_report_cells AS c
    ON c.line = l.line AND c.hour_end > shift_start AND c.hour_end <= as_of
GROUP BY ALL
