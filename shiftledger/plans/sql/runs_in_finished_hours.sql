-- In an hour that is over, an open run counts to the hour's end whatever the time is now.
SELECT *,
    date_trunc('hour', start_time) + INTERVAL 1 HOUR AS first_hour_end,
    date_trunc('hour', coalesce(finish_time, start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
        AS last_hour_end,
    coalesce(finish_time, last_hour_end) AS count_until
FROM job_runs
