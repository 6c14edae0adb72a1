-- uses: stamped_snapshots
WITH requests AS (
    SELECT line, hour, requested_at, 0::BIGINT AS zero,
        requested_at::DATE + to_hours(hour) AS hour_end,
        coalesce(sch_rate, 0) AS sch_rate,
        coalesce(time_runout, 0) AS time_runout,
        coalesce(is_24_7, false) AS is_24_7
    FROM repair_requests
    WHERE hour BETWEEN 0 AND 23
)
SELECT line, hour, hour_end AS t_stamp, sch_rate, time_runout, is_24_7,
    zero AS cnt, zero AS cnt_fltstp, zero AS cnt_infstp, zero AS cnt_miscstp,
    zero AS cnt_outstp, zero AS cnt_rej, zero AS cnt_run, zero AS cnt_safstp, zero AS cnt_stp,
    zero AS cnt_usrstp, zero AS time_ava, zero AS time_break, zero AS time_fltstp,
    zero AS time_infstp, zero AS time_miscstp, zero AS time_outstp, zero AS time_prdrun,
    zero AS time_run, zero AS time_safstp, zero AS time_setup, zero AS time_stp,
    zero AS time_usrstp
FROM requests
ANTI JOIN stamped_snapshots USING (line, hour_end)
QUALIFY row_number() OVER (
    PARTITION BY line, hour_end ORDER BY requested_at, sch_rate, time_runout, is_24_7
) = 1
