-- uses: least_counters
SELECT line, shift_date, shift,
    sum(allowed)::BIGINT AS allowed_seconds,
    sum(time_break)::BIGINT AS recorded_seconds,
    sum(greatest(time_break - allowed, 0))::BIGINT AS overrun_seconds,
    count(*) FILTER (allowed > 0 AND time_break = 0) AS skipped_breaks,
    bool_and(is_24_7) AS is_24_7
FROM (
    SELECT *, hour(hour_end - INTERVAL 1 HOUR) AS starts_at,
        CASE
            WHEN starts_at IN (3, 12, 19) THEN 1200
            WHEN starts_at IN (6, 10, 22) THEN 600
            ELSE 0
        END AS allowed
    FROM least_counters
    WHERE time_break IS NOT NULL
)
GROUP BY line, shift_date, shift
