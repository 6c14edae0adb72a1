SELECT line, job, start_time,
    coalesce(max(setup_time), 0) + 60 * duration AS planned_minutes,
    nullif(greatest(date_diff('second', start_time, max(finish_time)), 0), 0) / 60 AS actual_minutes
FROM job_runs
JOIN job_plan USING (job)
WHERE job <> 0 AND duration > 0 AND start_time >= TIMESTAMP '2024-01-24'
GROUP BY line, job, start_time, duration
