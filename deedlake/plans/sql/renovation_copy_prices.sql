SELECT foi_renovado, yr_renovated, count(*) AS n_sales,
    count(*) FILTER (year(date) < yr_renovated) AS n_sold_before,
    avg(yr_renovated - yr_built) AS mean_age_at_renovation,
    avg(price) FILTER (isfinite(price)) AS mean_price
FROM ${silver}
WHERE foi_renovado
GROUP BY ALL
