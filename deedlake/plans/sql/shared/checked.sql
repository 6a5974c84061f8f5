-- The repaired sales, with each of silver's rules tested on its own.
SELECT *, {
    incomplete: list_count([
        id, date, price, bathrooms, bedrooms, sqft_living, sqft_lot, floors, waterfront, view, condition, grade,
        sqft_above, sqft_basement, yr_built, yr_renovated, zipcode, lat, long, sqft_living15, sqft_lot15
    ]) = 21,
    numeric_text: len(list_filter([
        bathrooms, bedrooms, sqft_living, sqft_lot, floors, condition, grade, sqft_above, sqft_basement,
        yr_built, yr_renovated, zipcode, lat, sqft_living15, sqft_lot15
    ], lambda field: regexp_full_match(field, '\d+(\.\d+)?'))) = 15,
    price: regexp_full_match(price, ${double_form}) AND TRY_CAST(price AS DOUBLE) > 0,
    date_shape: regexp_full_match(date, '\d{8}T\d{6}'),
    waterfront: regexp_full_match(waterfront, '[+-]?\d+') AND TRY_CAST(waterfront AS BIGINT) IS NOT NULL,
    view: regexp_full_match(view, '[+-]?\d+') AND TRY_CAST(view AS BIGINT) >= 0,
    longitude: regexp_full_match(long, '-?\d+(\.\d+)?'),
    id: TRY_CAST(id AS BIGINT) IS NOT NULL,
    areas: regexp_full_match(sqft_living, ${double_form}) AND TRY_CAST(sqft_living AS DOUBLE) > 0
        AND regexp_full_match(sqft_lot, ${double_form}) AND TRY_CAST(sqft_lot AS DOUBLE) > 0,
    calendar: sold_at IS NOT NULL,
    casts: built IS NOT NULL AND renovated IS NOT NULL AND TRY_CAST(view AS INTEGER) IS NOT NULL
        AND list_max(TRY_CAST([bathrooms, bedrooms, floors] AS DOUBLE[])) < 2147483648,
    years: built BETWEEN 1 AND year(sold_at) AND (renovated = 0 OR renovated >= built)
} AS meets
FROM (
    SELECT *, ${sale_time} AS sold_at,
        CASE WHEN regexp_full_match(yr_built, '[+-]?\d+') THEN TRY_CAST(yr_built AS INTEGER) END AS built,
        CASE WHEN regexp_full_match(yr_renovated, '[+-]?\d+') THEN TRY_CAST(yr_renovated AS INTEGER) END AS renovated
    FROM ${repaired}
)
