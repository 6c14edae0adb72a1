-- uses: hourly_performance
SELECT line, pack_size, count(*) AS hours,
    avg(cnt / (running * sch_bottles_per_minute)) AS mean_speed
FROM hourly_performance
JOIN planned_run_hours USING (line, hour_end)
WHERE number_of_jobs = 1 AND running >= 30 AND cnt > 0 AND sch_bottles_per_minute > 0
GROUP BY line, pack_size
