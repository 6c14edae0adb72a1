SELECT job, line, start_time,
    coalesce(max(finish_time), least(start_time + INTERVAL 60 HOUR, TIMESTAMP '2024-01-31'))
        AS end_time
FROM job_runs
GROUP BY job, line, start_time
HAVING end_time > start_time
