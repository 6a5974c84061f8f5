SELECT id, floors, sqft_basement, coalesce(sqft_basement <= 0, false) AS no_basement,
    CASE WHEN no_basement THEN floor(floors) ELSE floors END AS floors_after
FROM ${sales}
WHERE floors <> floor(floors)
