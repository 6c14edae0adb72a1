-- uses: requested_shifts, message_headers
SELECT * EXCLUDE (first_run_time)
FROM requested_shifts
JOIN message_headers USING (plant_id, shift_date, shift)
