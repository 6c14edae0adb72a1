-- uses: plant_calendar_scope, calendar_counters
SELECT plant_id, line, shift_date, shift, shift_start, shift_end,
    count(hour_end) AS hours,
    coalesce(sum(cnt), 0)::BIGINT AS filled,
    CASE
        WHEN count(hour_end) = date_diff('hour', shift_start, shift_end) THEN 'complete'
        WHEN (SELECT max(t_stamp) FROM line_hours) > shift_end + INTERVAL 2 HOUR THEN 'timed_out'
        ELSE 'open'
    END AS status
FROM plant_calendar_scope
LEFT JOIN calendar_counters USING (plant_id, line, shift_date, shift, shift_start, shift_end)
GROUP BY plant_id, line, shift_date, shift, shift_start, shift_end
