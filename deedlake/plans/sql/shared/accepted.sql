-- The accepted raw sales, typed, with the untouched row in `raw` and the derived columns.
SELECT *, unnest(${features})
FROM (
    SELECT
        TRY_CAST(id AS BIGINT) AS id,
        sold_at AS date,
        TRY_CAST(price AS DOUBLE) AS price,
        TRY_CAST(floor(TRY_CAST(COLUMNS(['bathrooms', 'bedrooms']) AS DOUBLE)) AS INTEGER),
        TRY_CAST(COLUMNS(['sqft_living', 'sqft_lot']) AS DOUBLE),
        TRY_CAST(floor(TRY_CAST(floors AS DOUBLE)) AS INTEGER) AS floors,
        TRY_CAST(waterfront AS BIGINT) > 0 AS waterfront,
        TRY_CAST(view AS INTEGER) AS view,
        TRY_CAST(COLUMNS(['condition', 'grade', 'sqft_above', 'sqft_basement']) AS DOUBLE),
        built AS yr_built,
        renovated AS yr_renovated,
        zipcode,
        TRY_CAST(COLUMNS(['lat', 'long', 'sqft_living15', 'sqft_lot15']) AS DOUBLE),
        raw
    FROM ${judged}
    WHERE rule IS NULL
)
