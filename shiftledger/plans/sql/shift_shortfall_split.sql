-- uses: shift_report_cells
SELECT line, shift_date, shift, count(*) AS hours,
    sum(scheduled_bottles - warehouse_bottles)::BIGINT AS shortfall,
    sum(scheduled_bpm * (stopped_recorded - off_time))::BIGINT AS stop_loss,
    sum(scheduled_bpm * (setup_recorded - scheduled_setup))::BIGINT AS setup_loss,
    sum(scheduled_bpm * running_recorded - filler_bottles)::BIGINT AS speed_loss,
    sum(filler_bottles - warehouse_bottles)::BIGINT AS packing_loss,
    shortfall - stop_loss - setup_loss - speed_loss - packing_loss AS adjustment
FROM shift_report_cells
WHERE scheduled_bottles IS NOT NULL AND filler_bottles IS NOT NULL
GROUP BY line, shift_date, shift
