-- uses: job_hour_overlap, hourly_counters
SELECT line, job, count(DISTINCT hour_end) AS hours, sum(job_minutes)::BIGINT AS job_minutes,
    sum(share * coalesce(cnt, 0)) AS filled,
    sum(share * coalesce(time_fltstp, 0)) AS fault_minutes
FROM (
    SELECT *, job_minutes / sum(job_minutes) OVER (PARTITION BY line, hour_end) AS share
    FROM job_hour_overlap
    WHERE job <> 0 AND job_minutes > 0
)
JOIN hourly_counters USING (line, hour_end)
GROUP BY line, job
