WITH rules AS (
    SELECT generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS rule
    FROM (SELECT [
        'incomplete', 'numeric_text', 'price', 'date_shape', 'waterfront', 'view', 'longitude', 'id', 'areas',
        'calendar', 'cast', 'years'
    ] AS names)
), fates AS (
    SELECT coalesce(position, 13) AS stopped_at FROM ${judged} LEFT JOIN rules USING (rule)
)
SELECT position, rule, count(stopped_at) AS rows_in, count(*) FILTER (stopped_at = position) AS rows_rejected,
    count(*) FILTER (stopped_at > position) AS rows_out
FROM rules LEFT JOIN fates ON stopped_at >= position
GROUP BY ALL
