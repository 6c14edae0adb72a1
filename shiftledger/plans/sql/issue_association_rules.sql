-- uses: shift_time_log
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY line, shift_date, shift) AS basket,
        lower(trim(description, ' ')) AS activity
    FROM shift_time_log
    WHERE activity <> ''
), subsets(basket, activities) AS (
    SELECT basket, [activity] FROM items
    UNION ALL
    SELECT basket, list_append(activities, activity)
    FROM subsets
    JOIN items USING (basket)
    WHERE activity > activities[-1]
), counted AS MATERIALIZED (
    SELECT activities, count(*) AS shifts, (SELECT max(basket) FROM items) AS baskets
    FROM subsets
    GROUP BY activities
), rules AS (
    SELECT *, list_filter(activities, lambda activity: activity <> consequent) AS antecedent
    FROM (SELECT *, unnest(activities) AS consequent FROM counted)
    WHERE shifts >= 2 AND shifts * 500 >= baskets
)
SELECT antecedent, consequent, r.shifts, r.shifts / a.shifts AS confidence,
    confidence / (c.shifts / r.baskets) AS lift
FROM rules AS r
JOIN counted AS a ON a.activities = antecedent
JOIN counted AS c ON c.activities = [consequent]
WHERE r.shifts * 5 >= a.shifts
