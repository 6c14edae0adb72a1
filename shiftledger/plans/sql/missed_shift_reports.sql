-- uses: requested_shifts
WITH dates AS (
    SELECT plant_id,
        unnest(range(min(shift_date) + 1, max(shift_date), INTERVAL 1 DAY))::DATE AS shift_date
    FROM requested_shifts
    GROUP BY plant_id
)
SELECT plant_id, shift_date, shift, coalesce(r.runs, 0) AS runs,
    if(r.runs IS NULL, 'missed', 'repeated') AS status, first_run_time, last_run_time
FROM (SELECT *, unnest([1, 2, 3]) AS shift FROM dates)
LEFT JOIN requested_shifts AS r USING (plant_id, shift_date, shift)
WHERE r.runs IS DISTINCT FROM 1
