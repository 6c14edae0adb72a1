-- uses: placed_prints
SELECT line, hour_end, count(*) AS prints, coalesce(sum(erp_quantity), 0)::BIGINT AS warehouse
FROM placed_prints
GROUP BY ALL
