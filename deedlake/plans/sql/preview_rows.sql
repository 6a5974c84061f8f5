SELECT * FROM raw_sales ORDER BY ALL NULLS LAST LIMIT 10
