SELECT *,
    date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end,
    CAST(man_t_stamp AS DATE) AS shift_date,
    CAST(hour(man_t_stamp) // 8 + 1 AS INTEGER) AS shift
FROM print_log
WHERE line IS NOT NULL AND man_t_stamp IS NOT NULL
