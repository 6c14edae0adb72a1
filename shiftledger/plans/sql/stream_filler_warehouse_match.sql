-- uses: least_counters, placed_prints
WITH parts AS (
    SELECT line, shift_date, shift, 1 AS snapshot, cnt FROM least_counters
    UNION ALL BY NAME
    SELECT line, shift_date, shift, 1 AS label, erp_quantity FROM placed_prints
)
SELECT line, shift_date, shift, count(snapshot) AS hours, count(label) AS prints,
    coalesce(sum(cnt), 0)::BIGINT AS filled,
    coalesce(sum(erp_quantity), 0)::BIGINT AS labelled,
    CASE
        WHEN hours = 0 THEN 'no_snapshots'
        WHEN abs(filled - labelled) * 20 <= abs(filled) THEN 'agree'
        WHEN prints = 0 THEN 'no_prints'
        ELSE 'differ'
    END AS status
FROM parts
GROUP BY line, shift_date, shift
