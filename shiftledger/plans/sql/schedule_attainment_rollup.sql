-- uses: shift_totals
SELECT
    CASE
        WHEN plant_id IS NULL THEN 'all'
        WHEN line IS NULL THEN 'plant'
        WHEN shift_date IS NULL THEN 'line'
        ELSE 'day'
    END AS level,
    plant_id, line, shift_date, count(*) AS shifts,
    count(*) FILTER (scheduled_bottles > 0 AND warehouse_bottles >= scheduled_bottles)
        AS shifts_on_target,
    sum(scheduled_bottles)::BIGINT AS scheduled_bottles,
    sum(warehouse_bottles)::BIGINT AS warehouse_bottles,
    sum(filler_bottles)::BIGINT AS filler_bottles,
    sum(off_time)::BIGINT AS off_time,
    sum(warehouse_bottles) / nullif(sum(scheduled_bottles), 0) AS attainment
FROM shift_totals
JOIN plant_lines USING (line)
GROUP BY ROLLUP (plant_id, line, shift_date)
HAVING count(*) > 0
