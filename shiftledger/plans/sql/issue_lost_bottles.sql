-- uses: dated_log
WITH entries AS MATERIALIZED (
    SELECT line, coalesce(activity, '(none)') AS activity, row_number() OVER () AS entry,
        transdate + to_seconds(starttime) AS began,
        transdate + to_seconds(endtime + if(endtime < starttime, 86400, 0)) AS ended
    FROM dated_log
    WHERE starttime IS NOT NULL AND endtime IS NOT NULL
), runs AS (
    SELECT line, start_time, run_rate * pack_size AS per_hour,
        coalesce(finish_time, least(start_time + INTERVAL 60 HOUR, TIMESTAMP '2024-01-31'))
            AS end_time
    FROM job_runs
    JOIN job_plan USING (job)
    WHERE job <> 0 AND per_hour IS NOT NULL
), pairs AS (
    SELECT e.*, per_hour,
        greatest(0, date_diff('second', greatest(began, start_time), least(ended, end_time)))
            AS shared
    FROM entries AS e
    LEFT JOIN runs AS r ON r.line = e.line AND start_time < ended AND began < end_time
)
SELECT line, activity, count(DISTINCT entry) AS entries,
    sum(if(per_hour IS NULL, 0, shared))::BIGINT AS overlap_seconds,
    coalesce(sum(shared * per_hour), 0) / 3600 AS lost_bottles
FROM pairs
GROUP BY line, activity
