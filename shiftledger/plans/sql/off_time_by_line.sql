-- uses: stamped_snapshots, off_period_hours
SELECT hour_end,
    sum(if(line = '1', off_minutes, 0))::BIGINT AS line_1,
    sum(if(line = '2', off_minutes, 0))::BIGINT AS line_2,
    sum(if(line = '8', off_minutes, 0))::BIGINT AS line_8,
    sum(if(line = '9', off_minutes, 0))::BIGINT AS line_9,
    count(line) AS off_periods,
    coalesce(sum(since_start), 0)::BIGINT AS minutes_since_off_start
FROM (SELECT DISTINCT hour_end FROM stamped_snapshots)
LEFT JOIN off_period_hours USING (hour_end)
GROUP BY hour_end
