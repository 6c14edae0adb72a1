-- uses: cleaned_runs as job_runs, cleaned_prints as print_log, cleaned_snapshots as line_hours, shift_totals
WITH labelled AS (
    SELECT p.line, man_t_stamp::DATE AS shift_date, hour(man_t_stamp) // 8 + 1 AS shift,
        sum(erp_quantity * copies) AS raw,
        sum(erp_quantity * (copies - 1)) AS repeated,
        sum(erp_quantity) FILTER (h.line IS NULL) AS unreported
    FROM counted_prints AS p
    LEFT JOIN hourly_performance AS h
        ON h.line = p.line AND h.hour_end = date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR
    GROUP BY 1, 2, 3
), added AS (
    SELECT line, shift_date, shift, count(*) AS backfilled
    FROM stamped_snapshots
    WHERE is_backfilled
    GROUP BY ALL
)
SELECT plant_id, line, shift_date, shift,
    coalesce(hours, 0) AS hours,
    coalesce(backfilled, 0) AS backfilled_hours,
    coalesce(scheduled_bottles, 0) AS scheduled_bottles,
    coalesce(warehouse_bottles, 0) AS warehouse_bottles,
    coalesce(filler_bottles, 0) AS filler_bottles,
    coalesce(off_time, 0) AS off_time,
    coalesce(raw, 0)::BIGINT AS raw_bottles,
    coalesce(repeated, 0)::BIGINT AS repeated_bottles,
    coalesce(unreported, 0)::BIGINT AS unreported_bottles
FROM report_scope
LEFT JOIN shift_totals USING (line, shift_date, shift)
LEFT JOIN labelled USING (line, shift_date, shift)
LEFT JOIN added USING (line, shift_date, shift)
