SELECT column_name, count(*) FILTER (value = '') AS n_empty
FROM ${sale_columns} LEFT JOIN ${cells} USING (column_name)
GROUP BY ALL
