-- uses: warehouse_hourly
SELECT * FROM warehouse_hourly
