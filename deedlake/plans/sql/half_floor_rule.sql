SELECT * REPLACE (CASE WHEN sqft_basement <= 0 THEN floor(floors) ELSE floors END AS floors) FROM ${sales}
