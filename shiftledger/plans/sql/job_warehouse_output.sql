-- uses: placed_prints
WITH credited AS (
    SELECT p.line, coalesce(s.job, 0) AS job, man_t_stamp, coalesce(erp_quantity, 0) AS quantity
    FROM placed_prints AS p
    ASOF LEFT JOIN (
        SELECT line, start_time, max(job) AS job FROM job_runs WHERE job <> 0 GROUP BY ALL
    ) AS s ON p.line = s.line AND p.man_t_stamp >= s.start_time
), progress AS (
    SELECT *, if(job = 0, NULL, run_rate * pack_size * duration) AS planned_bottles,
        sum(quantity) OVER (PARTITION BY line, job ORDER BY man_t_stamp) AS made
    FROM credited
    LEFT JOIN job_plan USING (job)
)
SELECT line, job, count(*) AS prints, sum(quantity)::BIGINT AS bottles,
    min(man_t_stamp) AS first_print, max(man_t_stamp) AS last_print, planned_bottles,
    min(man_t_stamp) FILTER (made >= planned_bottles) AS reached_at
FROM progress
GROUP BY line, job, planned_bottles
