-- uses: calendar_counters, break_calendar
WITH listed AS (
    SELECT plant_id, coalesce(valid_from, TIMESTAMP '0002-01-01') AS since, valid_from,
        break_start_minute, break_minutes
    FROM shift_calendar
    UNION
    SELECT plant_id, TIMESTAMP '0001-01-01', NULL,
        unnest([epoch(break1), epoch(break2)])::INTEGER // 60,
        unnest([break1_minutes, break2_minutes])
    FROM plant_lines, break_calendar
), break_minutes_of_day AS (
    SELECT DISTINCT plant_id, since,
        ((break_start_minute + unnest(range(break_minutes))) % 1440 + 1440) % 1440 AS nth
    FROM listed
), allowances AS (
    SELECT plant_id, since, nth // 60 AS starts_at, 60 * count(*) AS seconds
    FROM break_minutes_of_day
    GROUP BY ALL
), hours AS (
    SELECT c.*, since, valid_from, hour(hour_end - INTERVAL 1 HOUR) AS starts_at
    FROM calendar_counters AS c
    ASOF JOIN (SELECT DISTINCT plant_id, since, valid_from FROM listed) AS p
        ON c.plant_id = p.plant_id AND hour_end > since
    WHERE time_break IS NOT NULL
)
SELECT hours.*, coalesce(seconds, 0) AS allowed
FROM hours
LEFT JOIN allowances USING (plant_id, since, starts_at)
