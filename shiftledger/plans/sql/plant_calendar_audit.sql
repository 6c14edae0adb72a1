-- uses: calendar_break_hours
SELECT plant_id, valid_from, starts_at::INTEGER AS hour, allowed::BIGINT AS allowed_seconds,
    count(*) AS hours,
    count(*) FILTER (time_break > 0) AS hours_with_break,
    avg(time_break) FILTER (time_break > 0) AS usual_seconds,
    CASE
        WHEN hours < 5 THEN 'too_few_hours'
        WHEN allowed = 0 AND 2 * hours_with_break > hours THEN 'unlisted_break'
        WHEN allowed > 0 AND 2 * hours_with_break < hours THEN 'unused_break'
        ELSE 'agrees'
    END AS finding
FROM calendar_break_hours
WHERE cnt > 0 AND is_24_7 IS NOT TRUE
GROUP BY plant_id, valid_from, starts_at, allowed
