-- uses: due_staffed_shifts
SELECT *, (
    SELECT min(date_diff('hour', e.shift_end, s.shift_start))
    FROM due_staffed_shifts AS e
    WHERE e.plant_id = s.plant_id AND e.crew = s.crew AND e.shift_end <= s.shift_start
) AS rest_hours, (
    SELECT sum(date_diff('hour', greatest(e.shift_start, s.shift_end - INTERVAL 7 DAY), e.shift_end))
    FROM due_staffed_shifts AS e
    WHERE e.plant_id = s.plant_id AND e.crew = s.crew
        AND e.shift_end > s.shift_end - INTERVAL 7 DAY AND e.shift_end <= s.shift_end
)::BIGINT AS week_hours
FROM due_staffed_shifts AS s
