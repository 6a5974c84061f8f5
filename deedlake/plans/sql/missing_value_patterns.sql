WITH marked AS (
    SELECT list_filter(names, lambda name, place: coalesce(fields[place], '') = '') AS missing,
        list_count(fields) < 21 AS has_null
    FROM (SELECT [*COLUMNS(*)] AS fields FROM ${stripped}),
        (SELECT list(column_name ORDER BY place) AS names FROM ${sale_columns})
)
SELECT coalesce(array_to_string(missing, ','), '') AS pattern, len(missing)::INTEGER AS n_columns,
    count(*) AS n_rows, count(*) FILTER (has_null) AS n_with_null
FROM marked
GROUP BY missing
