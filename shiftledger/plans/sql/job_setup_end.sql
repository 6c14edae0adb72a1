-- uses: runs_by_shift
SELECT line, job, start_time, finish_time, setup_time, shift_date, shift, setup_end
FROM runs_by_shift
