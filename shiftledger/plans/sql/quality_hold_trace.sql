WITH holds AS (
    SELECT DISTINCT lineid[2:] AS line,
        transdate + to_seconds(starttime) AS hold_start,
        transdate + to_seconds(endtime::BIGINT + if(endtime < starttime, 86400, 0)) AS hold_end
    FROM time_log
    WHERE starts_with(lineid, 'L') AND lower(trim(description, ' ')) = 'quality hold'
), labels AS (
    SELECT DISTINCT p.*, coalesce(s.job, 0) AS job
    FROM (FROM print_log WHERE erp_quantity > 0 AND man_t_stamp IS NOT NULL) AS p
    ASOF LEFT JOIN (
        SELECT line, start_time, max(job) AS job FROM job_runs WHERE job <> 0 GROUP BY ALL
    ) AS s ON p.line = s.line AND p.man_t_stamp >= s.start_time
)
SELECT line, man_t_stamp, erp_quantity, job, count(*) AS holds,
    min(hold_start) AS first_hold_start, max(hold_end) AS last_hold_end
FROM labels
JOIN holds USING (line)
WHERE man_t_stamp >= hold_start - INTERVAL 60 MINUTE AND man_t_stamp < hold_end
GROUP BY ALL
