SELECT id, date, zipcode, price,
    cume_dist() OVER (PARTITION BY year(date), zipcode ORDER BY price) AS zipcode_position,
    cume_dist() OVER (PARTITION BY year(date) ORDER BY price) AS market_position
FROM ${priced}
WHERE zipcode IS NOT NULL AND date IS NOT NULL
