WITH placed(table_name, data_date, status) AS (
    SELECT 'line_hours', t_stamp::DATE, 'loaded' FROM line_hours
    UNION ALL
    SELECT 'job_runs', start_time::DATE, 'loaded' FROM job_runs
    UNION ALL
    SELECT 'job_plan', NULL, 'loaded' FROM job_plan
    UNION ALL
    SELECT 'print_log', man_t_stamp::DATE,
        CASE
            WHEN line IS NULL THEN 'no_line'
            WHEN man_t_stamp IS NULL THEN 'no_time'
            ELSE 'loaded'
        END
    FROM print_log
    UNION ALL
    SELECT 'time_log', transdate,
        CASE
            WHEN lineid IS NULL OR lineid NOT LIKE 'L%' THEN 'no_line'
            WHEN transdate IS NULL THEN 'no_time'
            WHEN shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3') THEN 'loaded'
            ELSE 'bad_shift'
        END
    FROM time_log
)
SELECT *, count(*) AS row_count FROM placed GROUP BY ALL
