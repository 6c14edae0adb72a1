-- uses: stamped_snapshots
SELECT line, shift_date, shift, hour_end,
    CAST(hour(hour_end - INTERVAL 1 HOUR) AS INTEGER) AS hour,
    min(cnt) AS cnt,
    min(time_fltstp) / 60 AS time_fltstp,
    min(time_infstp) / 60 AS time_infstp,
    min(time_outstp) / 60 AS time_outstp,
    min(time_safstp) / 60 AS time_safstp,
    min(time_setup) / 60 AS time_setup,
    min(time_runout) / 60 AS time_ro,
    min(time_miscstp) / 60 AS time_miscstp,
    min(time_usrstp) / 60 AS time_usrstp,
    min(time_break) / 60 AS time_break,
    min(time_stp) / 60 AS time_stp,
    min(3600 - time_stp - time_setup - time_break) / 60 AS running,
    max(cnt * 60 / nullif(3600 - time_break, 0)) AS actual_rate,
    bool_and(is_24_7) AS is_24_7
FROM stamped_snapshots
GROUP BY line, shift_date, shift, hour_end
