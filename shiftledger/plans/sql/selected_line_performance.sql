-- uses: hourly_performance
SELECT line, shift_date, shift, hour_end, number_of_jobs, total_running, sch_bottles_per_minute,
    time_sch_setup, cnt, running, actual_rate, warehouse
FROM hourly_performance
WHERE line LIKE '%8'
    AND hour_end > TIMESTAMP '2024-01-22 08:00:00'
    AND hour_end <= TIMESTAMP '2024-01-25 16:00:00'
