-- Missing values, duplicates, price formats, date shapes and code values of the raw sales.
WITH cells AS ${cells},
every_column AS (FROM ${sale_columns} LEFT JOIN (SELECT *, 1 AS cell FROM cells) USING (column_name))
SELECT 'null_count' AS measure, column_name, '*' AS item, count(cell) - count(value) AS n FROM every_column GROUP BY ALL
UNION ALL
SELECT 'empty_count', column_name, '*', count(*) FILTER (value = '') FROM every_column GROUP BY ALL
UNION ALL
SELECT 'duplicate_groups', '*', '*', count(*) FROM ${duplicates}
UNION ALL
SELECT 'number_format', column_name, ${number_format}, count(*) FROM cells WHERE column_name = 'price' GROUP BY ALL
UNION ALL
SELECT 'mask', column_name, ${mask}, count(*) FROM cells WHERE column_name = 'date' GROUP BY ALL
UNION ALL
SELECT 'value', column_name, value, count(*) FROM cells WHERE column_name IN ('waterfront', 'view', 'floors')
GROUP BY ALL
