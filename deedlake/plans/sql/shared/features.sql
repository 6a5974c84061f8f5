-- The derived columns as of 2026.
{
    idade_imovel: TRY_CAST(2026 - yr_built::BIGINT AS INTEGER),
    foi_renovado: coalesce(yr_renovated > 0, false),
    tem_porao: coalesce(sqft_basement > 0, false),
    classificacao_tamanho_imovel:
        CASE WHEN sqft_lot <= 5000 THEN 'pequeno' WHEN sqft_lot <= 10000 THEN 'medio' ELSE 'grande' END
}
