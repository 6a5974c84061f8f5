-- A row's place among the rows of its id, the latest and greatest first.
row_number() OVER (
    PARTITION BY id
    ORDER BY date DESC, price DESC, bathrooms DESC, bedrooms DESC, sqft_living DESC, sqft_lot DESC, floors DESC,
        waterfront DESC, view DESC, condition DESC, grade DESC, sqft_above DESC, sqft_basement DESC, yr_built DESC,
        yr_renovated DESC, zipcode DESC, lat DESC, long DESC, sqft_living15 DESC, sqft_lot15 DESC
)
