SELECT *
FROM (
    SELECT unnest([
        CASE WHEN abs(sqft_above + sqft_basement - sqft_living) > 1 THEN 'area_sum' END,
        CASE WHEN yr_renovated > year(date) THEN 'renovated_after_sale' END,
        CASE WHEN NOT isfinite(price) THEN 'price_not_finite' END,
        CASE WHEN abs(lat - quantile_disc(lat, 0.5) OVER area) > 1
            OR abs(long - quantile_disc(long, 0.5) OVER area) > 1 THEN 'far_from_zipcode' END
    ]) AS finding, id, date, zipcode
    FROM ${silver}
    WINDOW area AS (PARTITION BY zipcode)
)
WHERE finding IS NOT NULL
