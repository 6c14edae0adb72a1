-- uses: shift_time_log
SELECT line, shift_date, shift, row_no, nullif(lower(trim(description, ' ')), '') AS activity
FROM shift_time_log
WHERE shift_date >= DATE '2024-01-24' OR activity IS NULL
