-- uses: shift_report
SELECT * FROM shift_report
