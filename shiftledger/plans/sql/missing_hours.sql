-- uses: report_scope, stamped_snapshots, warehouse_hourly
SELECT plant_id, line, shift_date, shift, hour_end, coalesce(warehouse, 0) AS warehouse
FROM (SELECT *, shift_start + to_hours(unnest(range(1, 9))) AS hour_end FROM report_scope)
ANTI JOIN stamped_snapshots USING (line, hour_end)
LEFT JOIN warehouse_hourly USING (line, hour_end)
