-- uses: least_counters, off_period_hours
SELECT line, hour_end,
    coalesce(sum(off_minutes), 0)::BIGINT AS off_minutes,
    count(off_minutes) AS off_periods
FROM least_counters
LEFT JOIN off_period_hours USING (line, hour_end)
GROUP BY line, hour_end
