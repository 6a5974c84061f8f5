WITH judged AS ${judged}, areas AS (
    SELECT zipcode, count(*) AS n_rows, count(*) - count(rule) AS n_accepted,
        count(*) FILTER (rule IS NULL AND raw IS DISTINCT FROM repaired) AS n_repaired
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (raw, sold_at, built, renovated, rule))) AS repaired FROM judged)
    GROUP BY ALL
), distinct_rows AS (
    SELECT zipcode, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ${stripped}) GROUP BY ALL
), top_rules AS (
    SELECT zipcode, rule FROM judged WHERE rule IS NOT NULL GROUP BY zipcode, rule
    QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY count(*) DESC, list_position([
        'incomplete', 'numeric_text', 'price', 'date_shape', 'waterfront', 'view', 'longitude', 'id', 'areas',
        'calendar', 'cast', 'years'
    ], rule)) = 1
)
SELECT areas.*, n_rows - n_distinct AS n_surplus, (n_rows - n_accepted) / n_rows AS reject_rate, rule AS top_rule
FROM areas
JOIN distinct_rows ON areas.zipcode IS NOT DISTINCT FROM distinct_rows.zipcode
LEFT JOIN top_rules ON areas.zipcode IS NOT DISTINCT FROM top_rules.zipcode
