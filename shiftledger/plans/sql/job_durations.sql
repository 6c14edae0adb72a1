SELECT job, line, start_time, finish_time,
    trunc((date_diff('second', start_time, finish_time) + 180) / 60)::BIGINT AS run_time,
    if(job = 0, date_diff('minute', start_time, finish_time), NULL) AS total_off_time,
    coalesce(finish_time, start_time + INTERVAL 60 HOUR) AS match_until,
    coalesce(finish_time, TIMESTAMP '2024-01-31') AS count_until,
    run_rate * pack_size / 60 AS scheduled_rate
FROM job_runs
LEFT JOIN job_plan USING (job)
