-- uses: log_event_links
SELECT event_id, count(*) AS entries, count(DISTINCT line) AS lines,
    count(DISTINCT (line, shift_date, shift)) AS shifts,
    coalesce(sum(duration::BIGINT), 0)::BIGINT AS minutes,
    min(shift_date) AS first_date, max(shift_date) AS last_date
FROM (SELECT *, unnest(list_distinct(event_ids)) AS event_id FROM log_event_links)
JOIN shift_time_log USING (line, shift_date, shift, row_no)
GROUP BY event_id
