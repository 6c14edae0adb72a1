-- uses: report_scope, shift_totals, shift_time_log
SELECT plant_id, shift_date, shift, recipients,
    'Report for Shift: ' || strftime(shift_start, '%Y-%m-%d %H:%M:%S') AS subject,
    count(*) AS lines_reported,
    coalesce(sum(scheduled_bottles), 0)::BIGINT AS scheduled_bottles,
    coalesce(sum(warehouse_bottles), 0)::BIGINT AS warehouse_bottles,
    coalesce(sum(entries), 0)::BIGINT AS log_entries
FROM report_scope
JOIN plants USING (plant_id)
LEFT JOIN shift_totals USING (line, shift_date, shift)
LEFT JOIN (SELECT line, shift_date, shift, count(*) AS entries FROM shift_time_log GROUP BY ALL)
    USING (line, shift_date, shift)
GROUP BY plant_id, shift_date, shift, recipients, shift_start
