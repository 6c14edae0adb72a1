WITH RECURSIVE citations AS MATERIALIZED (
    SELECT entry, digits::BIGINT AS event_id
    FROM (
        SELECT row_number() OVER () AS entry,
            unnest(regexp_extract_all(
                concat(problemdescription, problemdetails, actiondescription, maintenancename),
                'https://example\.invalid/event/([0-9]+)', 1
            )) AS digits
        FROM time_log
    )
    WHERE length(digits) <= 18
), links AS MATERIALIZED (
    SELECT DISTINCT a.event_id, b.event_id AS neighbour
    FROM citations AS a
    JOIN citations AS b USING (entry)
), reached(origin, event_id) AS (
    SELECT event_id, event_id FROM links GROUP BY event_id HAVING min(neighbour) = event_id
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (event_id) WHERE neighbour > origin
), members AS (
    SELECT event_id, min(origin) AS incident_id FROM reached GROUP BY event_id
)
SELECT *
FROM members
JOIN (
    SELECT incident_id, count(DISTINCT event_id) AS incident_events,
        count(DISTINCT entry) AS incident_entries
    FROM members
    JOIN citations USING (event_id)
    GROUP BY incident_id
) USING (incident_id)
