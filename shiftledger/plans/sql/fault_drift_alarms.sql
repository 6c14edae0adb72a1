-- uses: least_counters
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT line, hour_end, time_fltstp - 300 AS excess,
        row_number() OVER (PARTITION BY line ORDER BY hour_end) AS nth
    FROM least_counters
    WHERE time_fltstp IS NOT NULL
), walk(line, hour_end, nth, level, hours_rising) AS (
    SELECT line, hour_end, nth, greatest(excess, 0), 1::BIGINT FROM numbered WHERE nth = 1
    UNION ALL
    SELECT n.line, n.hour_end, n.nth,
        greatest(if(level >= 3600, 0, level) + excess, 0),
        if(level BETWEEN 1 AND 3599, hours_rising, 0) + 1
    FROM walk AS w
    JOIN numbered AS n ON n.line = w.line AND n.nth = w.nth + 1
)
SELECT line, hour_end, row_number() OVER (PARTITION BY line ORDER BY nth) AS alarm_no,
    level, hours_rising
FROM walk
WHERE level >= 3600
