WITH compared AS (
    SELECT *, 'old' AS side FROM ${sales} UNION ALL SELECT *, 'new' FROM ${merged}
), copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'old') AS in_old, count(*) FILTER (side = 'new') AS in_new
    FROM compared
    WHERE id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), differing AS (
    SELECT id, date, sum(in_old)::BIGINT AS n_old, sum(in_new)::BIGINT AS n_new
    FROM copies GROUP BY ALL HAVING bool_or(in_old <> in_new)
), one_sided AS (
    SELECT DISTINCT id, date, column_name, place
    FROM ${sale_cells} GROUP BY id, date, column_name, place, value HAVING count(DISTINCT side) = 1
)
SELECT id, date, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS status,
    n_old, n_new,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (n_old > 0 AND n_new > 0), '') AS changed_columns
FROM differing LEFT JOIN one_sided USING (id, date)
GROUP BY ALL
