-- uses: hourly_counters, warehouse_hourly
SELECT line, hour_end, cnt AS filled, coalesce(warehouse, 0) AS labelled,
    filled - labelled AS difference,
    sum(coalesce(difference, 0)) OVER history::BIGINT AS balance,
    sum(if(filled IS NULL, labelled, 0)) OVER history::BIGINT AS unmatched_labelled
FROM hourly_counters
FULL JOIN warehouse_hourly USING (line, hour_end)
WINDOW history AS (PARTITION BY line ORDER BY hour_end)
