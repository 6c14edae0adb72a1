-- uses: stamped_snapshots
SELECT line, count(*) AS snapshots, count(*) - count(DISTINCT hour_end) AS surplus,
    count(*) FILTER (abs(epoch_us(t_stamp) - epoch_us(hour_end)) > 60000000) AS off_clock,
    count(*) FILTER (hour <> hour(hour_end)) AS wrong_hour,
    count(*) FILTER (cnt + time_stp + time_setup + time_break IS NULL) AS incomplete,
    count(*) FILTER (cnt = 0 AND time_stp = 0 AND time_setup = 0 AND time_break = 0) AS all_zero,
    count(*) FILTER (cnt < 0 OR time_stp < 0 OR time_setup < 0 OR time_break < 0) AS negative,
    count(*) FILTER (time_stp + time_setup + time_break > 3600) AS over_full,
    count(*) FILTER (
        time_fltstp + time_infstp + time_outstp + time_safstp + time_miscstp + time_usrstp
            > time_stp
    ) AS causes_exceed
FROM stamped_snapshots
GROUP BY line
