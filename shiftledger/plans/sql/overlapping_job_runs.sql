-- uses: run_spans
SELECT line, a.job AS job_a, a.start_time AS start_a, b.job AS job_b, b.start_time AS start_b,
    least(a.end_time, b.end_time) AS overlap_end,
    date_diff('second', b.start_time, overlap_end) AS overlap_seconds
FROM run_spans AS a
JOIN run_spans AS b USING (line)
WHERE (a.start_time, a.job) < (b.start_time, b.job) AND b.start_time < a.end_time
