-- uses: shift_report_cells
SELECT a.line, a.hour_end, count(*) AS hours,
    coalesce(sum(b.scheduled_bottles), 0)::BIGINT AS scheduled_24h,
    sum(if(b.scheduled_bottles IS NULL, 0, b.warehouse_bottles))::BIGINT AS warehouse_24h,
    sum(if(b.scheduled_bottles IS NULL, 0, b.stopped_recorded))::BIGINT AS stopped_24h,
    warehouse_24h / nullif(scheduled_24h, 0) AS attainment_24h
FROM shift_report_cells AS a
JOIN shift_report_cells AS b
    ON a.line = b.line AND b.hour_end > a.hour_end - INTERVAL 24 HOUR AND b.hour_end <= a.hour_end
GROUP BY a.line, a.hour_end
