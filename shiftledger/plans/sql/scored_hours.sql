-- uses: least_counters
SELECT line, hour_end, time_fltstp >= 600 AS had_fault
FROM least_counters
WHERE time_fltstp IS NOT NULL AND hour_end > TIMESTAMP '2024-01-24'
