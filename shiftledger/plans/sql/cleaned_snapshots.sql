-- uses: report_scope
WITH stamped AS (
    SELECT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end,
        (cnt = 0 AND time_stp = 0 AND time_setup = 0 AND time_break = 0) IS TRUE AS is_placeholder
    FROM main.line_hours
)
SELECT * EXCLUDE (hour_end, is_placeholder), false AS is_backfilled
FROM stamped
QUALIFY NOT is_placeholder OR bool_and(is_placeholder) OVER (PARTITION BY line, hour_end)
UNION ALL
SELECT line, hour(hour_end)::INTEGER, hour_end, 0, 0, false,
    0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0,
    true
FROM (SELECT line, shift_start + to_hours(unnest(range(1, 9))) AS hour_end FROM report_scope)
ANTI JOIN stamped USING (line, hour_end)
