-- uses: calendar_break_hours
SELECT plant_id, line, shift_date, shift, shift_start, shift_end,
    sum(allowed)::BIGINT AS allowed_seconds,
    sum(time_break)::BIGINT AS recorded_seconds,
    sum(greatest(time_break - allowed, 0))::BIGINT AS overrun_seconds,
    count(*) FILTER (allowed > 0 AND time_break = 0) AS skipped_breaks,
    bool_and(is_24_7) AS is_24_7
FROM calendar_break_hours
GROUP BY plant_id, line, shift_date, shift, shift_start, shift_end
