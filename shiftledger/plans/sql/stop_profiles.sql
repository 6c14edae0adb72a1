-- uses: least_counters
WITH weeks AS (
    SELECT line, date_trunc('week', shift_date)::DATE AS week_start,
        sum(greatest(COLUMNS('^time_(.+stp)$'), 0)) AS '\1'
    FROM least_counters
    GROUP BY ALL
)
SELECT line, week_start, COLUMNS('^.+stp$') / stopped AS 'share_\0'
FROM (SELECT *, fltstp + infstp + miscstp + outstp + safstp + usrstp AS stopped FROM weeks)
WHERE stopped > 0
