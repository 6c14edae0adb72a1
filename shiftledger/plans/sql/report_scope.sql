-- uses: break_calendar
WITH starts AS (
    SELECT plant_id, line,
        unnest(range(report_from::TIMESTAMP, TIMESTAMP '2024-01-31', INTERVAL 8 HOUR))
            AS shift_start
    FROM plant_lines
)
SELECT plant_id, line, shift_start::DATE AS shift_date, shift,
    shift_start, shift_start + INTERVAL 8 HOUR AS shift_end,
    shift_date + break1 AS break1_start, break1_minutes,
    shift_date + break2 AS break2_start, break2_minutes
FROM starts
JOIN break_calendar ON shift = hour(shift_start) // 8 + 1
