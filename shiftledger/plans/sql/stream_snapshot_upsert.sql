-- uses: stamped_snapshots
SELECT line, hour_end, t_stamp, cnt, time_stp, time_setup, time_break,
    (cnt = 0 AND time_stp = 0 AND time_setup = 0 AND time_break = 0) IS TRUE AS is_placeholder,
    count(*) OVER (PARTITION BY line, hour_end) AS versions
FROM stamped_snapshots
QUALIFY row_number() OVER (
    PARTITION BY line, hour_end
    ORDER BY is_placeholder, t_stamp DESC, cnt DESC NULLS LAST, time_stp DESC NULLS LAST,
        time_setup DESC NULLS LAST, time_break DESC NULLS LAST
) = 1
