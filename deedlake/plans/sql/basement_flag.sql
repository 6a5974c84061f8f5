SELECT id, date, sqft_basement, ${features}.tem_porao AS tem_porao FROM ${sales}
