SELECT id, date, yr_renovated, ${features}.foi_renovado AS foi_renovado FROM ${sales}
