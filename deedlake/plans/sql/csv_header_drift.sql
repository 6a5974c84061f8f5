WITH files AS (SELECT file_id, names, count(*) - 1 AS n_records FROM ${csv_lines} GROUP BY ALL)
SELECT file_id,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (NOT list_contains(names, column_name)), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda name: NOT list_contains(expected, name)), ','), '')
        AS unknown_columns,
    list(place ORDER BY place) FILTER (list_contains(names, column_name)) IS DISTINCT FROM
        list(place ORDER BY list_position(names, column_name)) FILTER (list_contains(names, column_name))
        AS reordered,
    n_records
FROM files, (SELECT *, list(column_name) OVER () AS expected FROM ${sale_columns})
GROUP BY file_id, names, expected, n_records
