-- uses: dated_log
WITH occurrences AS (
    SELECT *,
        date_diff('second', lag(began) OVER (PARTITION BY line, activity ORDER BY began), began)
            AS gap
    FROM (SELECT DISTINCT line, activity, transdate + to_seconds(starttime) AS began FROM dated_log)
    WHERE activity IS NOT NULL AND began IS NOT NULL
)
SELECT line, activity, min(began) AS first_start, max(began) AS last_start, count(*) AS occurrences,
    min(gap) FILTER (gap <= 86400) AS shortest_gap_seconds
FROM (
    SELECT *,
        count(*) FILTER (gap > 86400) OVER (PARTITION BY line, activity ORDER BY began) AS episode
    FROM occurrences
)
GROUP BY line, activity, episode
HAVING count(*) > 1
