SELECT id, date, yr_built, ${features}.idade_imovel AS idade_imovel FROM ${sales}
