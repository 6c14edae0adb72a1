-- uses: shift_time_log
WITH pieces AS (
    -- Each piece but the first follows an address, and starts with the digits of its link, if any.
    SELECT *,
        replace(replace(replace(replace(
            combined_comments, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;') AS escaped,
        string_split(escaped, 'https://example.invalid/event/') AS parts,
        list_transform(parts[2:], lambda part: regexp_extract(part, '^[0-9]*')) AS digits
    FROM shift_time_log
)
SELECT line, shift_date, shift, row_no,
    list_filter(digits, lambda id: length(id) BETWEEN 1 AND 18)::BIGINT[] AS event_ids,
    parts[1] || array_to_string(list_transform(parts[2:], lambda part, nth: if(
        length(digits[nth]) BETWEEN 1 AND 18,
        '<a href="https://example.invalid/event/' || digits[nth] || '" target="_blank">Event = '
            || digits[nth] || '</a>' || substr(part, length(digits[nth]) + 1),
        'https://example.invalid/event/' || part
    )), '') AS comments_html
FROM pieces
WHERE len(list_filter(digits, lambda id: length(id) BETWEEN 1 AND 18)) > 0
