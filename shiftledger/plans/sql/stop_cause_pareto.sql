-- uses: least_counters
WITH causes AS (
    SELECT line, cause,
        coalesce(sum(lost), 0)::BIGINT AS seconds,
        coalesce(sum(n), 0)::BIGINT AS stops
    FROM (
        SELECT line,
            unnest(['fltstp', 'infstp', 'miscstp', 'outstp', 'safstp', 'usrstp']) AS cause,
            unnest([time_fltstp, time_infstp, time_miscstp, time_outstp, time_safstp, time_usrstp])
                AS lost,
            unnest([cnt_fltstp, cnt_infstp, cnt_miscstp, cnt_outstp, cnt_safstp, cnt_usrstp]) AS n
        FROM least_counters
    )
    GROUP BY line, cause
)
SELECT *,
    row_number() OVER ranked::INTEGER AS position,
    seconds / nullif(sum(seconds) OVER (PARTITION BY line), 0) AS share,
    sum(seconds) OVER ranked / nullif(sum(seconds) OVER (PARTITION BY line), 0) AS cumulative_share
FROM causes
WINDOW ranked AS (PARTITION BY line ORDER BY seconds DESC, cause)
