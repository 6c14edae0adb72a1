-- uses: shift_report_cells
SELECT line, shift_date, shift, count(*) AS hours,
    sum(coalesce(scheduled_bottles, 0))::BIGINT AS scheduled_bottles,
    sum(warehouse_bottles)::BIGINT AS warehouse_bottles,
    sum(coalesce(filler_bottles, 0))::BIGINT AS filler_bottles,
    sum(scheduled_setup)::BIGINT AS scheduled_setup,
    sum(coalesce(setup_recorded, 0))::BIGINT AS setup_recorded,
    sum(coalesce(break_recorded, 0))::BIGINT AS break_recorded,
    sum(coalesce(stopped_recorded, 0))::BIGINT AS stopped_recorded,
    sum(coalesce(running_recorded, 0))::BIGINT AS running_recorded,
    sum(total_time)::BIGINT AS total_time,
    sum(coalesce(runout, 0))::BIGINT AS runout,
    sum(off_time)::BIGINT AS off_time,
    sum(filler_bpm)::BIGINT AS filler_bpm
FROM shift_report_cells
GROUP BY line, shift_date, shift
