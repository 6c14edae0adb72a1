-- uses: least_counters, warehouse_hourly
WITH requested AS (
    SELECT line, requested_at::DATE + to_hours(hour) AS hour_end, count(*) AS requests,
        min(requested_at) AS first_request
    FROM repair_requests
    WHERE hour BETWEEN 0 AND 23
    GROUP BY ALL
)
SELECT line, hour_end, requests, first_request AS requested_at,
    coalesce(w.warehouse, 0) AS warehouse,
    CASE
        WHEN hour_end > first_request THEN 'future_hour'
        WHEN shift IS NOT NULL THEN 'already_present'
        WHEN w.warehouse > 0 THEN 'line_was_producing'
        ELSE 'plausible'
    END AS verdict
FROM requested
LEFT JOIN least_counters USING (line, hour_end)
LEFT JOIN warehouse_hourly AS w USING (line, hour_end)
