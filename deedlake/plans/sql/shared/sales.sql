-- The typed sales, with times as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', date) AS date) FROM typed_sales
