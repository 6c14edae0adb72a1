-- uses: least_counters
WITH used AS (
    SELECT *, date_trunc('week', shift_date)::DATE AS week_start,
        cnt_fltstp = 0 AND time_run > 0 AS is_clean,
        hour_end - to_hours(row_number() OVER (PARTITION BY line, is_clean ORDER BY hour_end))
            AS series
    FROM least_counters
    WHERE cnt_fltstp + time_fltstp + time_run IS NOT NULL
)
SELECT line, week_start, count(*) AS hours, sum(cnt_fltstp)::BIGINT AS faults,
    if(faults > 0, sum(time_run) / 60 / faults, NULL) AS minutes_between_faults,
    if(faults > 0, sum(time_fltstp) / 60 / faults, NULL) AS minutes_to_repair,
    max(clean_hours) AS longest_clean_hours
FROM (
    SELECT *, count(*) FILTER (is_clean) OVER (PARTITION BY line, week_start, series) AS clean_hours
    FROM used
)
GROUP BY line, week_start
