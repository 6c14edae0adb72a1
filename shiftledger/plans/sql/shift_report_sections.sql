-- uses: report_scope, shift_report, shift_time_log
WITH shifts AS (
    SELECT line, shift_date, shift,
        coalesce(list(label ORDER BY hour_end) FILTER (label IS NOT NULL), []) AS labels
    FROM report_scope
    LEFT JOIN shift_report_cells USING (line, shift_date, shift)
    GROUP BY line, shift_date, shift
)
SELECT line, shift_date, shift, 1 AS section_no, 1 AS row_no,
    ['Hours'] || labels || ['Sum'] AS cells
FROM shifts
UNION ALL
SELECT line, shift_date, shift, 1, 5, list_resize([''], len(labels) + 2, '')
FROM shifts
UNION ALL
SELECT line, shift_date, shift, 1, row_no + if(row_no <= 3, 1, 2),
    [m.metric]
    || list_transform([h0, h1, h2, h3, h4, h5, h6, h7][:len(labels)], lambda cell: concat(cell))
    || [if(row_no = 11, '', coalesce(total, 0)::VARCHAR)]
FROM (SELECT *, unnest(range(1, 12))::INTEGER AS row_no FROM shifts)
JOIN grid_metrics AS m USING (row_no)
LEFT JOIN shift_report USING (line, shift_date, shift, row_no)
UNION ALL
SELECT line, shift_date, shift, 2, row_no,
    list_transform(
        [prodid, description, duration, start_time, end_time, combined_comments],
        lambda cell: coalesce(cell, '')
    )
FROM shift_time_log
SEMI JOIN report_scope USING (line, shift_date, shift)
