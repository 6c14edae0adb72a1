-- uses: least_counters, shift_time_log
WITH parts AS (
    SELECT line, shift_date, shift, 1 AS snapshot,
        list_sum([time_fltstp, time_infstp, time_outstp, time_safstp, time_miscstp, time_usrstp,
            time_setup]) AS recorded
    FROM least_counters
    UNION ALL BY NAME
    SELECT line, shift_date, shift, 1 AS entry, duration::BIGINT AS logged
    FROM shift_time_log
)
SELECT line, shift_date, shift, count(snapshot) AS hours,
    coalesce(sum(recorded), 0) / 60 AS machine_minutes,
    count(entry) AS entries, entries > 0 AS has_log,
    coalesce(sum(logged), 0)::BIGINT AS logged_minutes,
    if(machine_minutes > 0, logged_minutes / machine_minutes, NULL) AS coverage
FROM parts
GROUP BY line, shift_date, shift
