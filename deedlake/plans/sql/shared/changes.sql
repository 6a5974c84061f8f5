-- Each change once, with times as UTC wall-clock times.
SELECT DISTINCT * REPLACE (timezone('UTC', recorded_at) AS recorded_at, timezone('UTC', date) AS date)
FROM sale_changes
