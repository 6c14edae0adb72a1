-- uses: shift_report_cells
WITH schedule AS (
    SELECT line, hour_end,
        round(round(sum(overlap_minutes * per_hour) / 3600, 8))::BIGINT AS bpm,
        round(sum(if(job <> 0, overlap_setup_seconds, 0)) / 60)::BIGINT AS setup
    FROM planned_run_hours
    GROUP BY line, hour_end
), targets AS (
    SELECT *,
        running_recorded + stopped_recorded + setup_recorded - setup - coalesce(idle, 0) AS m,
        CASE
            WHEN bpm * m >= 0 THEN bpm * m
            WHEN bpm * (m + break_recorded) < 0 THEN 0
            ELSE bpm * (m + break_recorded)
        END AS target
    FROM shift_report_cells
    JOIN schedule USING (line, hour_end)
    LEFT JOIN (
        SELECT line, hour_end, sum(overlap_minutes) AS idle FROM off_period_hours GROUP BY ALL
    ) USING (line, hour_end)
)
SELECT line, shift_date, shift,
    coalesce(sum(scheduled_bottles), 0)::BIGINT AS scheduled_bottles,
    sum(scheduled_setup)::BIGINT AS scheduled_setup,
    sum(off_time)::BIGINT AS off_time,
    coalesce(sum(target), 0)::BIGINT AS overlap_scheduled_bottles,
    sum(setup)::BIGINT AS overlap_scheduled_setup,
    coalesce(sum(idle), 0)::BIGINT AS overlap_off_time,
    count(*) FILTER (target IS DISTINCT FROM scheduled_bottles) AS hours_changed
FROM targets
GROUP BY line, shift_date, shift
