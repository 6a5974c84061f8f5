SELECT 1 AS load_no, * FROM ${gold_columns}
UNION ALL
(WITH raw_sales AS ${csv_records} SELECT 2, * FROM ${gold_columns})
