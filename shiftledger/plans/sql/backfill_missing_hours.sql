-- uses: missing_hours
SELECT *, false AS is_backfilled
FROM line_hours
UNION ALL
SELECT line, hour(hour_end)::INTEGER, hour_end, 0, 0, false,
    0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0,
    true
FROM missing_hours
