SELECT id, floors AS floors_raw, sqft_basement,
    CASE WHEN regexp_full_match(basement, ${double_form}) AND TRY_CAST(basement AS DOUBLE) <= 0
        THEN floor(number) ELSE number END AS floors
FROM (
    SELECT *, TRY_CAST(replace(regexp_replace(floors, '[^\d.,]', '', 'g'), ',', '.') AS DOUBLE) AS number,
        regexp_replace(sqft_basement, '[\t-\r ]', '', 'g') AS basement
    FROM raw_sales
)
WHERE number IS NOT NULL
