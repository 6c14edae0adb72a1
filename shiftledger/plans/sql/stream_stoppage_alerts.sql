-- uses: least_counters
SELECT line, min(hour_end) AS first_hour_end, max(hour_end) AS last_hour_end, count(*) AS hours,
    sum(time_fltstp)::BIGINT AS fault_seconds
FROM (
    SELECT *, hour_end - to_hours(row_number() OVER (PARTITION BY line ORDER BY hour_end)) AS series
    FROM least_counters
    WHERE time_fltstp >= 600
)
GROUP BY line, series
HAVING count(*) >= 2
