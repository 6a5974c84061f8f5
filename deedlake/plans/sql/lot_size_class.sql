SELECT id, date, sqft_lot, ${features}.classificacao_tamanho_imovel AS classificacao_tamanho_imovel FROM ${sales}
