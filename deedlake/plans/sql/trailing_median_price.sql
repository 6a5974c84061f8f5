SELECT DISTINCT zipcode, date::DATE AS sale_day, count(*) OVER period AS n_sales,
    median(price) OVER period AS median_price
FROM ${priced}
WHERE zipcode IS NOT NULL AND date IS NOT NULL
WINDOW period AS (PARTITION BY zipcode ORDER BY date::DATE RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
