WITH finite AS (
    SELECT zipcode, bedrooms, bathrooms,
        CASE WHEN isfinite(COLUMNS(['sqft_living', 'condition', 'grade']))
            THEN COLUMNS(['sqft_living', 'condition', 'grade']) END
    FROM ${sales}
), filled AS (
    SELECT id, date, zipcode,
        coalesce(own.bedrooms, area.bedrooms, overall.bedrooms) AS bedrooms,
        coalesce(own.bathrooms, area.bathrooms, overall.bathrooms) AS bathrooms,
        coalesce(own.sqft_living, area.sqft_living, overall.sqft_living) AS sqft_living,
        coalesce(own.condition, area.condition, overall.condition) AS condition,
        coalesce(own.grade, area.grade, overall.grade) AS grade,
        list_count([own.bedrooms, own.bathrooms, own.sqft_living, own.condition, own.grade]) AS n_known
    FROM ${sales} AS own
    LEFT JOIN (SELECT zipcode, quantile_disc(COLUMNS(* EXCLUDE (zipcode)), 0.5) FROM finite GROUP BY ALL) AS area
        USING (zipcode),
    (SELECT quantile_disc(COLUMNS(* EXCLUDE (zipcode)), 0.5) FROM finite) AS overall
)
SELECT * EXCLUDE (n_known),
    (list_count([bedrooms, bathrooms, sqft_living, condition, grade]) - n_known)::INTEGER AS n_filled
FROM filled
