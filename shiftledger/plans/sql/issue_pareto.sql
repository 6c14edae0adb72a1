-- uses: shift_time_log
WITH activities AS (
    SELECT plant_id, coalesce(nullif(lower(trim(description, ' ')), ''), '(none)') AS activity,
        count(*) AS entries, count(DISTINCT line) AS lines, sum(duration::BIGINT)::BIGINT AS minutes
    FROM shift_time_log
    JOIN plant_lines USING (line)
    WHERE duration::BIGINT > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranked::INTEGER AS position,
    sum(minutes) OVER ranked / sum(minutes) OVER plant AS cumulative_share,
    5 * (sum(minutes) OVER ranked - minutes) < 4 * sum(minutes) OVER plant AS is_major
FROM activities
WINDOW plant AS (PARTITION BY plant_id), ranked AS (plant ORDER BY minutes DESC, activity)
