SELECT written.* REPLACE (
    typed.bathrooms AS bathrooms,
    typed.bedrooms AS bedrooms,
    CASE WHEN regexp_full_match(written.view, ${double_form})
        THEN TRY_CAST(floor(TRY_CAST(written.view AS DOUBLE)) AS INTEGER) END AS view
)
FROM ${typed} AS typed
