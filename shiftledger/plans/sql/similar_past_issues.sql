-- uses: shift_time_log
WITH entries AS (
    -- A longer run of digits is no link, so it is first parted from the address before it.
    SELECT plant_id, line, shift_date, shift, row_no, combined_comments,
        list_distinct(regexp_extract_all(lower(regexp_replace(
            regexp_replace(combined_comments, '[0-9]{19,}', ' ', 'g'),
            'https://example\.invalid/event/[0-9]+', ' ', 'g'
        )), '\pL+')) AS words
    FROM shift_time_log
    JOIN plant_lines USING (line)
), pairs AS (
    SELECT e.plant_id, e.line, e.shift_date, e.shift, e.row_no, m.line AS match_line,
        m.shift_date AS match_shift_date, m.shift AS match_shift, m.row_no AS match_row_no,
        len(list_intersect(e.words, m.words)) AS common,
        common / (len(e.words) + len(m.words) - common) AS similarity,
        m.combined_comments AS match_comments
    FROM entries AS e
    JOIN entries AS m USING (plant_id)
    WHERE (m.shift_date, m.shift) < (e.shift_date, e.shift) AND len(e.words) > 0
)
SELECT plant_id, line, shift_date, shift, row_no,
    row_number() OVER (
        PARTITION BY line, shift_date, shift, row_no
        ORDER BY similarity DESC, match_shift_date DESC, match_shift DESC, match_line, match_row_no
    )::INTEGER AS position,
    match_line, match_shift_date, match_shift, match_row_no, similarity, match_comments
FROM pairs
WHERE similarity >= 0.5
QUALIFY position <= 3
