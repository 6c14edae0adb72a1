SELECT plant_id,
    (run_time - INTERVAL 72 HOUR)::DATE AS shift_date,
    CASE WHEN hour(run_time) < 8 THEN 3 WHEN hour(run_time) < 16 THEN 1 ELSE 2 END AS shift,
    count(DISTINCT run_time) AS runs,
    min(run_time) AS first_run_time,
    max(run_time) AS last_run_time
FROM report_runs
GROUP BY ALL
