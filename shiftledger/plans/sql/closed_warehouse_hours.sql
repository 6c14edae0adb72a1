-- uses: warehouse_hourly
SELECT *
FROM warehouse_hourly
WHERE hour_end + INTERVAL 2 HOUR <= (SELECT max(man_t_stamp) FROM placed_prints)
