-- The CSV records as the sale columns, with their file.
SELECT * EXCLUDE (line_no)
FROM (SELECT file_id, line_no, column_name, value FROM ${csv_cells})
PIVOT (any_value(value) FOR column_name IN (
    'id', 'date', 'price', 'bathrooms', 'bedrooms', 'sqft_living', 'sqft_lot', 'floors', 'waterfront',
    'view', 'condition', 'grade', 'sqft_above', 'sqft_basement', 'yr_built', 'yr_renovated', 'zipcode',
    'lat', 'long', 'sqft_living15', 'sqft_lot15'
))
