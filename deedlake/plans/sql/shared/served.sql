-- The rows of `unchecked` that meet the business rules, with the derived columns.
SELECT * REPLACE (CASE WHEN sqft_basement <= 0 THEN floor(floors) ELSE floors END AS floors), unnest(${features})
FROM unchecked
WHERE price > 0 AND sqft_living > 0 AND sqft_lot > 0
    AND yr_built BETWEEN 1 AND year(date) AND (yr_renovated = 0 OR yr_renovated >= yr_built)
