-- uses: stamped_snapshots
SELECT line, shift_date, shift, hour_end,
    min(COLUMNS(* EXCLUDE (line, shift_date, shift, hour_end, hour, t_stamp)))
FROM stamped_snapshots
GROUP BY line, shift_date, shift, hour_end
