-- uses: least_counters, placed_prints
SELECT line, min(hour_end) AS first_hour_end, max(hour_end) AS last_hour_end, count(*) AS hours,
    sum(cnt)::BIGINT AS unlabelled_bottles
FROM (
    SELECT *, hour_end - to_hours(row_number() OVER (PARTITION BY line ORDER BY hour_end)) AS series
    FROM least_counters
    ANTI JOIN placed_prints USING (line, hour_end)
    WHERE cnt > 0
)
GROUP BY line, series
HAVING count(*) >= 3
