SELECT ['plant_week', 'plant', 'week', 'all'][grouping(plant_id, week_start) + 1] AS level,
    plant_id, week_start, count(*) AS runs, count(DISTINCT job) AS jobs
FROM (SELECT *, date_trunc('week', start_time)::DATE AS week_start FROM job_runs WHERE job <> 0)
JOIN plant_lines USING (line)
GROUP BY CUBE (plant_id, week_start)
