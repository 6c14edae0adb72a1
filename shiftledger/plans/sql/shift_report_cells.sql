-- uses: hourly_performance, off_hourly
WITH rounded AS (
    SELECT *,
        round(time_sch_setup)::BIGINT AS scheduled_setup,
        round(time_setup)::BIGINT AS setup_recorded,
        round(time_break)::BIGINT AS break_recorded,
        round(time_stp)::BIGINT AS stopped_recorded,
        round(running)::BIGINT AS running_recorded,
        round(round(sch_bottles_per_minute, 8))::BIGINT AS scheduled_bpm,
        running_recorded + stopped_recorded + setup_recorded - scheduled_setup - off_minutes AS m
    FROM hourly_performance
    JOIN off_hourly USING (line, hour_end)
)
SELECT line, shift_date, shift, hour_end,
    (row_number() OVER (PARTITION BY line, shift_date, shift ORDER BY hour_end) - 1)::INTEGER
        AS hour_index,
    hour || '-' || (hour + 1) AS label,
    CASE
        WHEN scheduled_bpm * m >= 0 THEN scheduled_bpm * m
        WHEN scheduled_bpm * (m + break_recorded) < 0 THEN 0
        ELSE scheduled_bpm * (m + break_recorded)
    END AS scheduled_bottles,
    warehouse AS warehouse_bottles,
    cnt AS filler_bottles,
    scheduled_setup, setup_recorded, break_recorded, stopped_recorded, running_recorded,
    60::BIGINT AS total_time,
    round(time_ro)::BIGINT AS runout,
    off_minutes AS off_time,
    if(off_minutes = 0, 0, off_minutes - trunc(time_break)::BIGINT) AS off_net_of_break,
    scheduled_bpm,
    coalesce(round(actual_rate), 0)::BIGINT AS filler_bpm
FROM rounded
