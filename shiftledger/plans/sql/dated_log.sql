SELECT *,
    substr(lineid, 2) AS line,
    nullif(lower(trim(description, ' ')), '') AS activity
FROM time_log
WHERE starts_with(lineid, 'L') AND transdate IS NOT NULL
