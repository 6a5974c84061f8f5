SELECT id, date, yr_built, yr_renovated, sqft_basement, sqft_lot, unnest(${features}) FROM ${sales}
