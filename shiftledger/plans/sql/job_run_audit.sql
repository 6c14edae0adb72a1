SELECT line, count(*) AS runs, count(*) - count(DISTINCT (r.job, start_time)) AS surplus,
    count(*) FILTER (p.job IS NULL) AS unplanned,
    count(*) FILTER (p.job <> 0 AND (coalesce(run_rate, 0) <= 0 OR coalesce(pack_size, 0) <= 0))
        AS unrated,
    count(*) FILTER (finish_time < start_time) AS reversed,
    count(*) FILTER (finish_time IS NULL) AS still_open,
    count(*) FILTER (finish_time IS NULL AND start_time < latest_start) AS superseded,
    count(*) FILTER (finish_time IS NULL AND start_time < TIMESTAMP '2024-01-31' - INTERVAL 60 HOUR)
        AS past_cap,
    count(*) FILTER (start_time + to_minutes(setup_time) > finish_time) AS setup_too_long
FROM (SELECT *, max(start_time) OVER (PARTITION BY line) AS latest_start FROM job_runs) AS r
LEFT JOIN job_plan AS p ON p.job = r.job
GROUP BY line
