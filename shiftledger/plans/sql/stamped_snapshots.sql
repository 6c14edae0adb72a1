SELECT *,
    CAST(hour_end - INTERVAL 1 HOUR AS DATE) AS shift_date,
    CAST(hour(hour_end - INTERVAL 1 HOUR) // 8 + 1 AS INTEGER) AS shift
FROM (SELECT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM line_hours)
