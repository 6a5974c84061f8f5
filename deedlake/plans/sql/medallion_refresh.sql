WITH raw_sales AS ${csv_records}
SELECT * FROM ${gold}
