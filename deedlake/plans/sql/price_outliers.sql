WITH used AS (SELECT *, year(date) AS sale_year FROM ${rated}), quartiles AS (
    SELECT zipcode, sale_year, list(rate ORDER BY rate)[(count(*) + 3) // 4] AS q1,
        list(rate ORDER BY rate)[(3 * count(*) + 3) // 4] AS q3
    FROM used
    GROUP BY ALL
)
SELECT id, date, zipcode, rate AS price_per_sqft, q1, q3,
    CASE WHEN rate < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN rate > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM used JOIN quartiles USING (zipcode, sale_year)
WHERE side IS NOT NULL
