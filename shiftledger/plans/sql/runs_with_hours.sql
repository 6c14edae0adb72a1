SELECT *,
    date_trunc('hour', start_time) + INTERVAL 1 HOUR AS first_hour_end,
    date_trunc('hour', coalesce(finish_time, start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
        AS last_hour_end,
    coalesce(finish_time, TIMESTAMP '2024-01-31') AS count_until
FROM job_runs
