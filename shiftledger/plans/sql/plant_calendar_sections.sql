-- uses: plant_calendar_report, plant_calendar_scope, plant_calendar_log, grid_metrics
WITH shifts AS (
    SELECT s.line, s.shift_date, s.shift, shift_start, shift_end,
        coalesce(list(label ORDER BY hour_end) FILTER (label IS NOT NULL), []) AS labels,
        coalesce(list([
            scheduled_bottles, warehouse_bottles, scheduled_setup, setup_recorded, break_recorded,
            stopped_recorded, running_recorded, total_time, runout, off_time, scheduled_bpm
        ] ORDER BY hour_end) FILTER (label IS NOT NULL), []) AS hours
    FROM plant_calendar_scope AS s
    LEFT JOIN shift_report_cells AS c
        ON c.line = s.line AND hour_end > shift_start AND hour_end <= shift_end
    GROUP BY s.line, s.shift_date, s.shift, shift_start, shift_end
), metrics AS (
    SELECT *, list_transform(hours, lambda figures: figures[row_no]) AS by_hour
    FROM shifts, grid_metrics
)
SELECT * EXCLUDE (labels, hours), 1 AS section_no, 1 AS row_no,
    ['Hours'] || labels || ['Sum'] AS cells
FROM shifts
UNION ALL
SELECT * EXCLUDE (labels, hours), 1, 5, list_resize([''], len(labels) + 2, '')
FROM shifts
UNION ALL
SELECT line, shift_date, shift, shift_start, shift_end, 1, row_no + if(row_no <= 3, 1, 2),
    [metric]
    || list_transform(by_hour, lambda cell: concat(cell))
    || [if(row_no = 11, '', coalesce(list_sum(by_hour), 0)::VARCHAR)]
FROM metrics
UNION ALL
SELECT line, shift_date, shift, shift_start, shift_end, 2, row_no,
    list_transform(
        [prodid, description, duration, start_time, end_time, combined_comments],
        lambda cell: coalesce(cell, '')
    )
FROM plant_calendar_log
SEMI JOIN plant_calendar_scope USING (line, shift_start)
