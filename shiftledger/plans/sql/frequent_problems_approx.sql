SELECT problem, count(*) AS entries, sum(count(*)) OVER ()::BIGINT AS total
FROM (SELECT lower(trim(problemdescription, ' ')) AS problem FROM time_log)
WHERE problem <> ''
GROUP BY problem
QUALIFY entries * 200 >= total
