SELECT idade_imovel, count(*) AS n_sales, count(*) FILTER (foi_renovado) AS n_renovated,
    avg(price) FILTER (isfinite(price)) AS mean_price,
    median(price / sqft_living) FILTER (isfinite(price)) AS median_price_per_sqft
FROM ${silver}
GROUP BY ALL
