-- The sale columns in table order.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place
FROM (
    SELECT [
        'id', 'date', 'price', 'bathrooms', 'bedrooms', 'sqft_living', 'sqft_lot', 'floors', 'waterfront',
        'view', 'condition', 'grade', 'sqft_above', 'sqft_basement', 'yr_built', 'yr_renovated', 'zipcode',
        'lat', 'long', 'sqft_living15', 'sqft_lot15'
    ] AS names
)
