SELECT change_id, id, zipcode, baseline, price / sqft_living / baseline AS ratio,
    CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN ratio > 3 THEN 'high' WHEN ratio < 1 / 3 THEN 'low' END AS alert
FROM ${changes}
LEFT JOIN (SELECT zipcode, quantile_disc(rate, 0.5) AS baseline FROM ${rated} GROUP BY ALL) USING (zipcode)
WHERE change_type <> 'delete' AND zipcode IS NOT NULL AND alert IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(sqft_living) AND sqft_living > 0
