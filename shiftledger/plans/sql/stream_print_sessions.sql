-- uses: placed_prints
WITH marked AS (
    SELECT *,
        man_t_stamp - INTERVAL 30 MINUTE
            > lag(man_t_stamp) OVER (PARTITION BY line ORDER BY man_t_stamp) AS after_pause
    FROM placed_prints
)
SELECT line, min(man_t_stamp) AS first_print, max(man_t_stamp) AS last_print, count(*) AS prints,
    coalesce(sum(erp_quantity), 0)::BIGINT AS bottles
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY line ORDER BY man_t_stamp) AS spell
    FROM marked
)
GROUP BY line, spell
