SELECT id, first_day, lead(first_day) OVER property AS second_day, first_price,
    lead(first_price) OVER property AS second_price, (second_day - first_day)::INTEGER AS days_held,
    second_price / first_price AS price_ratio
FROM (SELECT id, date::DATE AS first_day, max(price) AS first_price FROM ${priced} GROUP BY ALL)
WHERE id IS NOT NULL AND first_day IS NOT NULL
WINDOW property AS (PARTITION BY id ORDER BY first_day)
QUALIFY second_day IS NOT NULL
