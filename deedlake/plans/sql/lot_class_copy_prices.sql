SELECT classificacao_tamanho_imovel, sale_year, count(*) AS n_sales,
    count(*) / sum(count(*)) OVER (PARTITION BY sale_year) AS year_share,
    median(price) FILTER (isfinite(price)) AS median_price
FROM (SELECT *, year(date)::INTEGER AS sale_year FROM ${silver})
GROUP BY classificacao_tamanho_imovel, sale_year
