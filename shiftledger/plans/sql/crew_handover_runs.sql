-- uses: due_staffed_shifts
SELECT DISTINCT s.plant_id, s.shift_end AS handed_over_at, s.crew AS from_crew, n.crew AS to_crew,
    job, line, start_time, finish_time,
    date_diff('minute', start_time, s.shift_end) AS minutes_so_far
FROM due_staffed_shifts AS s
JOIN staffed_shifts AS n ON n.plant_id = s.plant_id AND n.shift_start = s.shift_end
JOIN plant_lines AS l ON l.plant_id = s.plant_id
JOIN job_runs USING (line)
WHERE s.crew IS DISTINCT FROM n.crew AND start_time < s.shift_end
    AND coalesce(finish_time, start_time + INTERVAL 60 HOUR) > s.shift_end
