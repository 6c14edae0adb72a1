-- uses: three_break_calendar as break_calendar, hourly_performance
SELECT line, row_number() OVER (PARTITION BY line ORDER BY hour_end) AS row_no, * EXCLUDE (line)
FROM hourly_performance
