-- uses: placed_prints
SELECT line, shift_date, shift, count(*) AS prints,
    count(*) FILTER (nth > 1) AS surplus_prints,
    coalesce(sum(erp_quantity), 0)::BIGINT AS warehouse,
    coalesce(sum(erp_quantity) FILTER (nth = 1), 0)::BIGINT AS distinct_warehouse
FROM (
    SELECT *, row_number() OVER (PARTITION BY line, man_t_stamp, erp_quantity) AS nth
    FROM placed_prints
)
GROUP BY line, shift_date, shift
HAVING surplus_prints > 0
