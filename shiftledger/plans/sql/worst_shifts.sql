-- uses: shift_totals, shift_time_log
WITH worst AS (
    SELECT *, date_trunc('week', shift_date)::DATE AS week_start,
        scheduled_bottles - warehouse_bottles AS shortfall,
        row_number() OVER (
            PARTITION BY plant_id, week_start ORDER BY shortfall DESC, shift_date, shift, line
        )::INTEGER AS position
    FROM shift_totals
    JOIN plant_lines USING (line)
    WHERE shortfall > 0
), longest AS (
    SELECT *, count(*) OVER (PARTITION BY line, shift_date, shift) AS entries
    FROM shift_time_log
    QUALIFY row_number() OVER (
        PARTITION BY line, shift_date, shift ORDER BY duration::BIGINT DESC NULLS LAST, row_no
    ) = 1
)
SELECT plant_id, week_start, position, line, shift_date, shift, shortfall,
    coalesce(entries, 0) AS log_entries,
    if(duration IS NULL, NULL, description) AS top_issue,
    duration::BIGINT AS top_issue_minutes
FROM worst
LEFT JOIN longest USING (line, shift_date, shift)
WHERE position <= 3
