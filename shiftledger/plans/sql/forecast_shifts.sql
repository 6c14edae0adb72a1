-- uses: least_counters, placed_prints
WITH examples AS (
    SELECT line, shift_date, shift, coalesce(sum(erp_quantity), 0)::BIGINT AS actual,
        shift_date < DATE '2024-01-24' AS is_past
    FROM (SELECT DISTINCT line, shift_date, shift FROM least_counters)
    LEFT JOIN placed_prints USING (line, shift_date, shift)
    GROUP BY line, shift_date, shift
)
SELECT line, shift_date, shift, actual,
    coalesce(
        avg(actual) FILTER (is_past) OVER (PARTITION BY line),
        avg(actual) FILTER (is_past) OVER (),
        0
    ) AS baseline
FROM examples
QUALIFY NOT is_past
