WITH usable AS (
    SELECT *, ${recency} AS recency
    FROM ${rated}
    WHERE COLUMNS(['id', 'date', 'zipcode', 'bedrooms']) IS NOT NULL AND ${on_globe}
), kept AS (
    SELECT * FROM usable QUALIFY recency = min(recency) OVER (PARTITION BY id, date)
), comparables AS (
    SELECT own.id, own.date, own.price, own.sqft_living, other.rate
    FROM kept AS own
    LEFT JOIN kept AS other ON other.zipcode = own.zipcode AND other.bedrooms = own.bedrooms AND other.id <> own.id
        AND other.date < own.date AND other.date >= own.date - INTERVAL 365 DAYS
    QUALIFY row_number() OVER (PARTITION BY own.id, own.date ORDER BY ${millimetres}, other.date DESC, other.id) <= 5
)
SELECT id, date, price, count(rate)::INTEGER AS n_comparables, sqft_living * avg(rate) AS estimate
FROM comparables
GROUP BY id, date, price, sqft_living
