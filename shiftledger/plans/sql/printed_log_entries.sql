-- uses: dated_log
WITH entries AS (
    SELECT *,
        transdate + to_seconds(starttime) AS began,
        transdate + to_seconds(endtime) AS ended,
        concat(problemdescription, problemdetails, actiondescription, maintenancename)
            AS combined_comments
    FROM dated_log
    WHERE shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3')
)
SELECT line, transdate AS shift_date, right(shiftid, 1)::INTEGER AS shift,
    row_number() OVER (
        PARTITION BY line, transdate, shiftid
        ORDER BY starttime NULLS FIRST, endtime NULLS FIRST, prodid NULLS FIRST,
            description NULLS FIRST, hours NULLS FIRST, combined_comments
    )::INTEGER AS row_no,
    prodid, description,
    round(hours * 60)::BIGINT::VARCHAR AS duration,
    printf('%s %s %2d %d %7s', dayname(transdate), strftime(began, '%b'), day(began), year(began),
        strftime(began, '%-I:%M%p')) AS start_time,
    printf('%s %s %2d %d %7s', dayname(transdate), strftime(ended, '%b'), day(ended), year(ended),
        strftime(ended, '%-I:%M%p')) AS end_time,
    combined_comments, began, endtime, hours
FROM entries
