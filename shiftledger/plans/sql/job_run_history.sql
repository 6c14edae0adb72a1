WITH states AS (
    SELECT *, false AS is_deleted, NULL::BIGINT AS from_change_id
    FROM job_runs
    QUALIFY row_number() OVER (
        PARTITION BY job, line, start_time
        ORDER BY finish_time DESC NULLS LAST, setup_time DESC NULLS LAST,
            active_time DESC NULLS LAST
    ) = 1
    UNION
    SELECT job, line, start_time,
        if(op = 'delete', NULL, finish_time),
        if(op = 'delete', NULL, setup_time),
        if(op = 'delete', NULL, active_time),
        op = 'delete', change_id
    FROM job_run_changes
), versions AS (
    SELECT *
    FROM states
    WINDOW run AS (PARTITION BY job, line, start_time ORDER BY from_change_id NULLS FIRST)
    QUALIFY is_deleted <> lag(is_deleted, 1, true) OVER run
        OR finish_time IS DISTINCT FROM lag(finish_time) OVER run
        OR setup_time IS DISTINCT FROM lag(setup_time) OVER run
        OR active_time IS DISTINCT FROM lag(active_time) OVER run
)
SELECT job, line, start_time, (row_number() OVER run)::INTEGER AS version_no,
    finish_time, setup_time, active_time, is_deleted, from_change_id,
    lead(from_change_id) OVER run AS to_change_id
FROM versions
WINDOW run AS (PARTITION BY job, line, start_time ORDER BY from_change_id NULLS FIRST)
