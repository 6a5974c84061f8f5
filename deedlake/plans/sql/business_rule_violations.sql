SELECT *
FROM (
    SELECT unnest([
        CASE WHEN price <= 0 THEN 'nonpositive_price' END,
        CASE WHEN sqft_living <= 0 OR sqft_lot <= 0 THEN 'nonpositive_area' END,
        CASE WHEN yr_built > year(date) THEN 'built_after_sale' END,
        CASE WHEN yr_renovated > 0 AND yr_renovated < yr_built THEN 'renovated_before_built' END
    ]) AS rule, id, date, price, sqft_living, sqft_lot, yr_built, yr_renovated
    FROM ${sales}
)
WHERE rule IS NOT NULL
