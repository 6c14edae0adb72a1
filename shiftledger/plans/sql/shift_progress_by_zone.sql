-- uses: runs_in_finished_hours as runs_with_hours, shift_report_cells
WITH clocks AS (
    SELECT DISTINCT plant_id, now_utc, zone,
        timezone(zone, timezone('UTC', now_utc)) AS as_of,
        as_of::DATE AS shift_date,
        (hour(as_of) // 8 + 1)::INTEGER AS shift,
        timezone('UTC', timezone(zone, shift_date + to_hours(8 * shift - 8))) AS shift_start_utc,
        timezone('UTC', timezone(zone, shift_date + to_hours(8 * shift))) AS shift_end_utc,
        date_sub('minute', shift_start_utc, now_utc) AS elapsed_minutes
    FROM clock_readings
    JOIN plant_zones USING (plant_id)
    WHERE now_utc IS NOT NULL AND zone IS NOT NULL
)
SELECT k.plant_id, l.line, k.* EXCLUDE (plant_id), count(c.hour_end) AS hours,
    coalesce(sum(COLUMNS(['scheduled_bottles', 'warehouse_bottles', 'off_time'])), 0)::BIGINT
FROM clocks AS k
JOIN plant_lines AS l USING (plant_id)
LEFT JOIN shift_report_cells AS c
    ON c.line = l.line AND c.shift_date = k.shift_date AND c.shift = k.shift AND c.hour_end <= as_of
GROUP BY ALL
