WITH sale_days AS (SELECT DISTINCT id, date::DATE AS sale_day FROM ${sales})
SELECT id, earlier.sale_day AS first_day, later.sale_day AS second_day, (second_day - first_day)::INTEGER AS days_apart
FROM sale_days AS earlier JOIN sale_days AS later USING (id)
WHERE days_apart BETWEEN 1 AND 180
