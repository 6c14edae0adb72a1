-- uses: printed_log_entries, calendar_shifts
WITH entries AS (
    SELECT e.*, l.plant_id, e.shift_date + to_hours(8 * e.shift - 8) AS standard_start,
        if(
            own.shift IS NOT NULL,
            began,
            least(greatest(began, standard_start), standard_start + to_seconds(8 * 3600 - 1))
        ) AS counted_from
    FROM printed_log_entries AS e
    JOIN plant_lines AS l USING (line)
    LEFT JOIN calendar_shifts AS own
        ON own.plant_id = l.plant_id AND own.shift_date = e.shift_date AND own.shift = e.shift
        AND began >= own.shift_start AND began < own.shift_end
)
SELECT line, s.shift_date, s.shift, shift_start, shift_end,
    row_number() OVER (
        PARTITION BY line, shift_start
        ORDER BY began NULLS FIRST, e.shift_date, endtime NULLS FIRST, prodid NULLS FIRST,
            description NULLS FIRST, hours NULLS FIRST, combined_comments
    )::INTEGER AS row_no,
    prodid, description, duration, start_time, end_time, combined_comments
FROM entries AS e
JOIN calendar_shifts AS s
    ON s.plant_id = e.plant_id AND counted_from >= shift_start AND counted_from < shift_end
