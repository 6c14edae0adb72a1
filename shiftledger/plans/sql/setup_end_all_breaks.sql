-- uses: break_calendar
WITH setups AS (
    SELECT DISTINCT start_time, setup_time FROM job_runs WHERE setup_time > 0
), shifts AS (
    SELECT *,
        unnest(range(
            date_trunc('day', start_time), start_time + to_minutes(2 * setup_time + 60),
            INTERVAL 8 HOUR
        )) AS shift_start
    FROM setups
), pauses AS (
    SELECT start_time, setup_time, greatest(begins, start_time) AS paused_at,
        epoch_us(begins + to_minutes(minutes)) - epoch_us(paused_at) AS pause
    FROM (
        SELECT *, shift_start::DATE + unnest([break1, break2]) AS begins,
            unnest([break1_minutes, break2_minutes]) AS minutes
        FROM shifts
        JOIN break_calendar ON shift = hour(shift_start) // 8 + 1
    )
    WHERE pause > 0
    -- A break is met if it comes before the end that the earlier breaks have led to.
    QUALIFY epoch_us(paused_at) < epoch_us(start_time + to_minutes(setup_time)) - pause
        + sum(pause) OVER (PARTITION BY start_time, setup_time ORDER BY paused_at)
), delays AS (
    SELECT start_time, setup_time, sum(pause)::BIGINT AS delay, count(*) AS met
    FROM pauses
    GROUP BY ALL
)
SELECT line, job, start_time, setup_time,
    start_time + to_minutes(if(setup_time < 0, 0, setup_time)) + to_microseconds(coalesce(delay, 0))
        AS setup_end,
    if(setup_time IS NULL, NULL, coalesce(met, 0)) AS breaks_met
FROM job_runs
LEFT JOIN delays USING (start_time, setup_time)
WHERE job <> 0
