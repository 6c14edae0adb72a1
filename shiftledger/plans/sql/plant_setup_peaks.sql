WITH setups AS (
    SELECT plant_id, line, start_time, start_time + to_minutes(setup_time) AS end_time
    FROM job_runs
    JOIN plant_lines USING (line)
    WHERE job <> 0 AND setup_time > 0
), moments AS (
    SELECT plant_id, start_time AS moment FROM setups
    UNION
    SELECT plant_id, unnest(range(date_trunc('day', start_time), end_time, INTERVAL 1 DAY))
    FROM setups
)
SELECT plant_id, moment::DATE AS setup_date, count(DISTINCT line) AS peak_lines, moment AS peak_at
FROM moments
JOIN setups USING (plant_id)
WHERE start_time <= moment AND moment < end_time
GROUP BY plant_id, moment
QUALIFY row_number() OVER (PARTITION BY plant_id, setup_date ORDER BY peak_lines DESC, moment) = 1
