-- uses: least_counters
WITH marked AS (
    SELECT *,
        (lag(hour_end) OVER w = hour_end - INTERVAL 1 HOUR
            AND lag(cnt) OVER w = cnt AND lag(time_stp) OVER w = time_stp) IS NOT TRUE AS moved
    FROM least_counters
    WINDOW w AS (PARTITION BY line ORDER BY hour_end)
)
SELECT line, min(hour_end) AS first_hour_end, max(hour_end) AS last_hour_end, count(*) AS hours,
    cnt, cnt * (count(*) - 1) AS suspect_bottles
FROM (SELECT *, count_if(moved) OVER (PARTITION BY line ORDER BY hour_end) AS series FROM marked)
GROUP BY line, series, cnt
HAVING count(*) >= 3 AND cnt > 0
