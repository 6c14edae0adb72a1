-- uses: plant_calendar_report, due_staffed_shifts
WITH worked AS (
    SELECT t.*, staffing, crew
    FROM plant_calendar_report AS t
    JOIN due_staffed_shifts USING (plant_id, shift_start)
), compared AS (
    SELECT *, scheduled_bottles * (
        SELECT sum(o.warehouse_bottles) / sum(o.scheduled_bottles)
        FROM worked AS o
        WHERE o.line = w.line AND hour(o.shift_start) = hour(w.shift_start) AND o.crew <> w.crew
        HAVING sum(o.scheduled_bottles) > 0
    ) AS expected
    FROM worked AS w
)
SELECT *,
    CASE WHEN scheduled_bottles > 0 THEN warehouse_bottles / scheduled_bottles END AS attainment,
    CASE WHEN expected_bottles > 0 THEN compared_bottles / expected_bottles END AS output_index
FROM (
    SELECT plant_id, staffing, crew,
        sum(COLUMNS(['hours', 'scheduled_bottles', 'warehouse_bottles', 'stopped_recorded']))::BIGINT,
        coalesce(sum(warehouse_bottles) FILTER (expected IS NOT NULL), 0)::BIGINT AS compared_bottles,
        coalesce(sum(expected), 0) AS expected_bottles
    FROM compared
    GROUP BY plant_id, staffing, crew
)
