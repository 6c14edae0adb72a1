-- uses: hourly_performance
SELECT * FROM hourly_performance
