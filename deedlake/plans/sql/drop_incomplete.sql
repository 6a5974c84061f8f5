SELECT * FROM raw_sales WHERE COLUMNS(*) IS NOT NULL
