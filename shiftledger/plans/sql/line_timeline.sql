-- uses: run_spans
WITH slices AS (
    SELECT line, edge AS slice_start, lead(edge) OVER (PARTITION BY line ORDER BY edge) AS slice_end
    FROM (SELECT DISTINCT line, unnest([start_time, end_time]) AS edge FROM run_spans)
    QUALIFY slice_end IS NOT NULL
), states AS (
    SELECT s.line, slice_start, slice_end,
        CASE
            WHEN count(job) = 0 THEN 'uncovered'
            WHEN bool_and(job = 0) THEN 'off'
            WHEN bool_and(job <> 0) THEN 'production'
            ELSE 'conflict'
        END AS state
    FROM slices AS s
    LEFT JOIN run_spans AS r
        ON r.line = s.line AND start_time <= slice_start AND slice_start < end_time
    GROUP BY s.line, slice_start, slice_end
), stretches AS (
    SELECT *,
        row_number() OVER (PARTITION BY line ORDER BY slice_start)
            - row_number() OVER (PARTITION BY line, state ORDER BY slice_start) AS stretch
    FROM states
)
SELECT line, min(slice_start) AS segment_start, max(slice_end) AS segment_end, state,
    date_diff('second', segment_start, segment_end) AS seconds
FROM stretches
GROUP BY line, state, stretch
