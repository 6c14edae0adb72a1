-- uses: placed_prints, shift_time_log
WITH mentions(line, kind) AS (
    SELECT line, 'snapshot' FROM line_hours
    UNION ALL SELECT line, 'run' FROM job_runs
    UNION ALL SELECT line, 'print' FROM placed_prints
    UNION ALL SELECT line, 'entry' FROM shift_time_log
    UNION ALL SELECT line, 'listing' FROM plant_lines
)
SELECT line,
    count(*) FILTER (kind = 'snapshot') AS snapshots,
    count(*) FILTER (kind = 'run') AS runs,
    count(*) FILTER (kind = 'print') AS prints,
    count(*) FILTER (kind = 'entry') AS log_entries,
    if(bool_or(kind = 'listing'), 'no_data', 'unlisted') AS status
FROM mentions
GROUP BY line
HAVING bool_and(kind = 'listing') OR bool_and(kind <> 'listing')
