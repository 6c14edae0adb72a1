-- uses: report_scope, least_counters
SELECT plant_id, line, shift_date, shift,
    count(hour_end) AS hours,
    coalesce(sum(cnt), 0)::BIGINT AS filled,
    CASE
        WHEN count(hour_end) = 8 THEN 'complete'
        WHEN (SELECT max(t_stamp) FROM line_hours) > shift_end + INTERVAL 2 HOUR THEN 'timed_out'
        ELSE 'open'
    END AS status
FROM report_scope
LEFT JOIN least_counters USING (line, shift_date, shift)
GROUP BY plant_id, line, shift_date, shift, shift_end
