-- uses: requested_shifts
SELECT DISTINCT plant_id, shift_date, shift, job, line, start_time, finish_time,
    date_diff('minute', start_time, shift_date + to_hours(8 * shift)) AS minutes_so_far
FROM requested_shifts
JOIN plant_lines USING (plant_id)
JOIN job_runs USING (line)
WHERE start_time < shift_date + to_hours(8 * shift)
    AND coalesce(finish_time, start_time + INTERVAL 60 HOUR) > shift_date + to_hours(8 * shift)
