-- uses: hourly_performance
SELECT line, hour_end,
    CASE
        WHEN shift IS NULL THEN 'no_snapshot'
        WHEN EXISTS (
            FROM runs_with_hours AS r
            WHERE r.line = h.line AND h.hour_end BETWEEN first_hour_end AND last_hour_end
        ) THEN 'no_plan'
        ELSE 'no_run'
    END AS reason,
    cnt, coalesce(warehouse, 0) AS warehouse
FROM (FROM hourly_counters FULL JOIN warehouse_hourly USING (line, hour_end)) AS h
ANTI JOIN hourly_performance USING (line, hour_end)
