WITH months AS (
    SELECT zipcode, date_trunc('month', date)::DATE AS sale_month, count(*) AS n_sales, sum(price) AS total_price,
        median(price) AS median_price, median(rate) AS median_price_per_sqft
    FROM ${rated}
    WHERE zipcode IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, own.median_price / earlier.median_price AS year_ago_ratio
FROM months AS own
LEFT JOIN months AS earlier ON earlier.zipcode = own.zipcode AND earlier.sale_month = own.sale_month - INTERVAL 1 YEAR
