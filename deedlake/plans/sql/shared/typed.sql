-- Every raw row typed field by field, with its text in `written`.
SELECT
    TRY_CAST(integers.id AS BIGINT) AS id,
    sold_at AS date,
    doubles.price,
    TRY_CAST(floor(doubles.bathrooms) AS INTEGER) AS bathrooms,
    TRY_CAST(floor(doubles.bedrooms) AS INTEGER) AS bedrooms,
    doubles.sqft_living, doubles.sqft_lot, doubles.floors,
    TRY_CAST(integers.waterfront AS BIGINT) > 0 AS waterfront,
    TRY_CAST(integers.view AS INTEGER) AS view,
    doubles.condition, doubles.grade, doubles.sqft_above, doubles.sqft_basement,
    TRY_CAST(integers.yr_built AS INTEGER) AS yr_built,
    TRY_CAST(integers.yr_renovated AS INTEGER) AS yr_renovated,
    written.zipcode,
    doubles.lat, doubles.long, doubles.sqft_living15, doubles.sqft_lot15,
    written
FROM (SELECT written, ${sale_time} AS sold_at FROM ${stripped} AS written)
POSITIONAL JOIN (SELECT regexp_extract(COLUMNS(*), '^[+-]?\d+\z') FROM ${stripped}) AS integers
POSITIONAL JOIN (
    SELECT TRY_CAST(regexp_extract(COLUMNS(*), '^(' || ${double_form} || ')\z') AS DOUBLE) FROM ${stripped}
) AS doubles
