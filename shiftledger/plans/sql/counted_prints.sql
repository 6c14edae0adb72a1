SELECT *, count(*) AS copies
FROM print_log
WHERE line IS NOT NULL AND man_t_stamp IS NOT NULL
GROUP BY ALL
