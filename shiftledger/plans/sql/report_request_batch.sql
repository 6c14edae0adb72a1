-- uses: shift_report_cells, job_hour_minutes
SELECT r.*,
    greatest(0, date_diff('hour', range_start, range_end)) AS expected_hours,
    count(c.hour_end) AS hours,
    coalesce(sum(COLUMNS([
        'scheduled_bottles', 'warehouse_bottles', 'filler_bottles', 'scheduled_setup', 'off_time'
    ])), 0)::BIGINT,
    sum(c.warehouse_bottles) / nullif(sum(c.scheduled_bottles), 0) AS attainment,
    (
        SELECT coalesce(list(DISTINCT job ORDER BY job), [])
        FROM job_hour_minutes AS j
        WHERE j.line = r.line AND j.hour_end > r.range_start AND j.hour_end <= r.range_end
            AND job <> 0
    ) AS jobs
FROM (SELECT DISTINCT line, range_start, range_end FROM report_requests) AS r
LEFT JOIN shift_report_cells AS c
    ON c.line = r.line AND c.hour_end > range_start AND c.hour_end <= range_end
GROUP BY r.line, range_start, range_end
