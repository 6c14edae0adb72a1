-- uses: placed_prints
WITH setups AS (
    SELECT line, job, start_time, start_time + to_minutes(greatest(max(setup_time), 0)) AS due
    FROM job_runs
    WHERE job <> 0
    GROUP BY line, job, start_time
), labels AS (
    SELECT line, man_t_stamp FROM placed_prints WHERE erp_quantity > 0
)
SELECT s.*, b.man_t_stamp AS last_before, a.man_t_stamp AS first_after,
    date_diff('second', last_before, first_after) AS gap_seconds,
    date_diff('second', due, first_after) AS delay_seconds
FROM setups AS s
ASOF LEFT JOIN labels AS b ON s.line = b.line AND s.due >= b.man_t_stamp
ASOF LEFT JOIN labels AS a ON s.line = a.line AND s.due < a.man_t_stamp
