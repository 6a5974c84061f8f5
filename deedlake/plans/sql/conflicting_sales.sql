WITH compared AS (SELECT *, 1 AS side FROM ${sales}), differing AS (
    SELECT id, date, column_name, place FROM (SELECT DISTINCT * FROM ${sale_cells}) GROUP BY ALL HAVING count(*) > 1
)
SELECT *
FROM (SELECT id, date, count(*) AS n_rows, count(DISTINCT compared) AS n_versions FROM compared GROUP BY ALL)
JOIN (
    SELECT id, date, string_agg(column_name, ',' ORDER BY place) AS differing_columns FROM differing GROUP BY ALL
) USING (id, date)
