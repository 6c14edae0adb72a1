SELECT lineid, count(*) AS entries,
    count(*) FILTER (lineid IS NULL OR lineid NOT LIKE 'L%' OR transdate IS NULL OR shift IS NULL)
        AS unreported,
    count(*) FILTER (coalesce(trim(description, ' '), '') = '') AS no_activity,
    count(*) FILTER (coalesce(hours, 0) <= 0) AS no_length,
    count(*) FILTER (
        abs(hours * 3600 - (endtime - starttime + if(endtime < starttime, 86400, 0))) > 60
    ) AS length_mismatch,
    count(*) FILTER (floor(starttime / 28800) + 1 <> shift) AS outside_shift
FROM (SELECT *, list_position(['SHIFT-1', 'SHIFT-2', 'SHIFT-3'], shiftid) AS shift FROM time_log)
GROUP BY lineid
