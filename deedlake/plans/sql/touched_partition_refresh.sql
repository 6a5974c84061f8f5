SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS sale_month,
    count(*) FILTER (origin = 'before') AS n_before, count(*) FILTER (origin = 'after') AS n_after,
    bool_or(origin = 'change') AS rewritten
FROM (
    SELECT date, 'before' AS origin FROM ${sales}
    UNION ALL SELECT date, 'after' FROM ${merged}
    UNION ALL SELECT date, 'change' FROM ${changes} WHERE id IS NOT NULL AND date IS NOT NULL
)
GROUP BY ALL
