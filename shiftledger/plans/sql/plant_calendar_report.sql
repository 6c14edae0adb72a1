-- uses: runs_by_calendar_hour as runs_by_shift, shift_report_cells
SELECT l.plant_id, line, s.shift_date, s.shift, shift_start, shift_end, count(*) AS hours,
    coalesce(sum(COLUMNS([
        'scheduled_bottles', 'warehouse_bottles', 'filler_bottles', 'scheduled_setup',
        'setup_recorded', 'break_recorded', 'stopped_recorded', 'running_recorded', 'total_time',
        'runout', 'off_time'
    ])), 0)::BIGINT
FROM shift_report_cells
JOIN plant_lines AS l USING (line)
JOIN calendar_shifts AS s
    ON s.plant_id = l.plant_id AND hour_end > shift_start AND hour_end <= shift_end
GROUP BY l.plant_id, line, s.shift_date, s.shift, shift_start, shift_end
