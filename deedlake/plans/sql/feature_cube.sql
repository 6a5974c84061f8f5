SELECT coalesce(COLUMNS(* EXCLUDE (n_sales, n_properties, mean_price, price_per_sqft))::VARCHAR, 'all'),
    n_sales, n_properties, mean_price, price_per_sqft
FROM (
    SELECT classificacao_tamanho_imovel, foi_renovado, tem_porao, waterfront, count(*) AS n_sales,
        count(DISTINCT id) AS n_properties, avg(price) AS mean_price, sum(price) / sum(sqft_living) AS price_per_sqft
    FROM ${silver}
    WHERE isfinite(price)
    GROUP BY CUBE (classificacao_tamanho_imovel, foi_renovado, tem_porao, waterfront)
    HAVING count(*) > 0
)
