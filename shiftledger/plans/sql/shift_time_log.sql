-- uses: printed_log_entries
SELECT * EXCLUDE (began, endtime, hours) FROM printed_log_entries
