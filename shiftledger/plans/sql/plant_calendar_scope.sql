-- uses: calendar_shifts
SELECT plant_id, line, shift_date, shift, shift_start, shift_end, breaks
FROM plant_lines
JOIN calendar_shifts USING (plant_id)
WHERE shift_start >= report_from AND shift_end <= TIMESTAMP '2024-01-31'
