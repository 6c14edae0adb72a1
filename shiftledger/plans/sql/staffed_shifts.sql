-- uses: calendar_shifts
WITH in_force AS (
    SELECT plant_id, shift_date, shift, shift_start, shift_end, (
        SELECT max(valid_from) FROM crew_rota AS r
        WHERE r.plant_id = s.plant_id AND valid_from <= shift_date
    ) AS since
    FROM calendar_shifts AS s
)
SELECT DISTINCT s.* EXCLUDE (since),
    CASE WHEN since IS NULL THEN 'no_rota' WHEN crew IS NULL THEN 'unstaffed' ELSE 'staffed' END
        AS staffing,
    crew
FROM in_force AS s
LEFT JOIN (SELECT * FROM crew_rota WHERE crew IS NOT NULL) AS r
    ON r.plant_id = s.plant_id AND valid_from = since AND r.shift = s.shift
    AND cycle_day = (shift_date - since) % cycle_days + 1
