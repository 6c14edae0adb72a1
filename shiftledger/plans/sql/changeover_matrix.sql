WITH neighbours AS (
    SELECT *, lag(job) OVER history AS from_job, lag(pack_size) OVER history AS from_pack
    FROM (
        SELECT line, job, start_time, max(setup_time) AS setup
        FROM job_runs
        WHERE job <> 0
        GROUP BY ALL
    )
    LEFT JOIN job_plan USING (job)
    WINDOW history AS (PARTITION BY line ORDER BY start_time, job)
)
SELECT plant_id, from_pack, pack_size AS to_pack, count(*) AS changeovers,
    avg(setup) AS mean_setup, median(setup::DOUBLE) AS median_setup
FROM neighbours
JOIN plant_lines USING (line)
WHERE job <> from_job AND from_pack IS NOT NULL AND pack_size IS NOT NULL
GROUP BY ALL
