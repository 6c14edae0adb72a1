-- uses: job_filler_output, job_warehouse_output
WITH entries AS (
    SELECT hours,
        (
            SELECT max(job) FROM job_runs WHERE line = lineid[2:] AND prodid = 'WO' || job
        ) AS named_job,
        (
            SELECT job FROM job_runs
            WHERE line = lineid[2:] AND start_time <= transdate + to_seconds(starttime)
            ORDER BY start_time DESC, job DESC LIMIT 1
        ) AS running_job
    FROM time_log
    WHERE starts_with(lineid, 'L') AND transdate IS NOT NULL AND starttime IS NOT NULL
), logged AS (
    SELECT coalesce(named_job, running_job) AS job, count(*) AS entries,
        sum(hours) FILTER (hours > 0) AS hours, count(*) FILTER (named_job IS NULL) AS inferred
    FROM entries
    GROUP BY ALL
)
SELECT job,
    (SELECT count(DISTINCT (line, start_time)) FROM job_runs WHERE job = j.job) AS runs,
    run_rate * pack_size * duration AS planned_bottles,
    coalesce(f.bottles, 0) AS filled,
    coalesce(w.bottles, 0)::BIGINT AS labelled,
    if(planned_bottles > 0, labelled / planned_bottles, NULL) AS completion,
    coalesce(entries, 0) AS log_entries,
    coalesce(hours, 0) AS logged_hours,
    coalesce(inferred, 0) AS inferred_entries
FROM (SELECT job FROM job_plan UNION SELECT job FROM job_runs) AS j
LEFT JOIN job_plan USING (job)
LEFT JOIN (SELECT job, sum(filled) AS bottles FROM job_filler_output GROUP BY job) AS f USING (job)
LEFT JOIN (SELECT job, sum(bottles) AS bottles FROM job_warehouse_output GROUP BY job) AS w
    USING (job)
LEFT JOIN logged USING (job)
WHERE job <> 0
