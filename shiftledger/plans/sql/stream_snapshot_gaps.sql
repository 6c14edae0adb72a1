-- uses: least_counters
SELECT line, hour_end + INTERVAL 1 HOUR AS first_missing,
    lead(hour_end) OVER (PARTITION BY line ORDER BY hour_end) - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', hour_end, last_missing) AS hours
FROM least_counters
QUALIFY hours > 0
