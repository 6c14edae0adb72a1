-- uses: calendar_shifts, least_counters
SELECT l.plant_id, line, s.shift_date, s.shift, shift_start, shift_end,
    c.* EXCLUDE (line, shift_date, shift)
FROM least_counters AS c
JOIN plant_lines AS l USING (line)
JOIN calendar_shifts AS s
    ON s.plant_id = l.plant_id AND hour_end > shift_start AND hour_end <= shift_end
