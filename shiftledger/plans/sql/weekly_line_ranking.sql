-- uses: shift_totals
WITH weeks AS (
    SELECT line, date_trunc('week', shift_date)::DATE AS week_start,
        sum(scheduled_bottles)::BIGINT AS scheduled_bottles,
        sum(warehouse_bottles)::BIGINT AS warehouse_bottles
    FROM shift_totals
    GROUP BY ALL
), ranked AS (
    SELECT *, warehouse_bottles / scheduled_bottles AS attainment,
        rank() OVER (PARTITION BY week_start ORDER BY attainment DESC) AS position
    FROM weeks
    WHERE scheduled_bottles > 0
)
SELECT r.*,
    r.attainment - earlier.attainment AS attainment_change,
    earlier.position - r.position AS places_gained
FROM ranked AS r
LEFT JOIN ranked AS earlier ON earlier.line = r.line AND earlier.week_start = r.week_start - 7
