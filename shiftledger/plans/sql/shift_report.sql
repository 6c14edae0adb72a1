-- uses: shift_report_cells, grid_metrics
WITH figures AS (
    SELECT line, shift_date, shift, hour_index,
        unnest(range(1, 12))::INTEGER AS row_no,
        unnest([
            scheduled_bottles, warehouse_bottles, scheduled_setup, setup_recorded, break_recorded,
            stopped_recorded, running_recorded, total_time, runout, off_time, scheduled_bpm
        ]) AS cell
    FROM shift_report_cells
)
SELECT line, shift_date, shift, row_no, metric,
    max(cell) FILTER (hour_index = 0) AS h0,
    max(cell) FILTER (hour_index = 1) AS h1,
    max(cell) FILTER (hour_index = 2) AS h2,
    max(cell) FILTER (hour_index = 3) AS h3,
    max(cell) FILTER (hour_index = 4) AS h4,
    max(cell) FILTER (hour_index = 5) AS h5,
    max(cell) FILTER (hour_index = 6) AS h6,
    max(cell) FILTER (hour_index = 7) AS h7,
    if(row_no = 11, NULL, coalesce(sum(cell), 0))::BIGINT AS total
FROM figures
JOIN grid_metrics USING (row_no)
GROUP BY line, shift_date, shift, row_no, metric
