WITH properties AS (
    SELECT * FROM (SELECT * FROM ${sales} WHERE id IS NOT NULL QUALIFY ${recency} = 1)
    WHERE ${on_globe} AND isfinite(sqft_living) AND sqft_living > 0 AND isfinite(sqft_lot) AND sqft_lot > 0
), nearest AS (
    SELECT own.id, unnest(min_by(other.id, ${millimetres}::HUGEINT * (1::HUGEINT << 64) + other.id, 15)) AS other_id
    FROM properties AS own JOIN properties AS other ON own.id <> other.id
    GROUP BY own.id
)
SELECT own.id, count(other.id)::INTEGER AS n_neighbours, avg(other.sqft_living) AS mean_living,
    avg(other.sqft_lot) AS mean_lot, own.sqft_living15, own.sqft_lot15
FROM properties AS own LEFT JOIN nearest USING (id) LEFT JOIN properties AS other ON other.id = other_id
GROUP BY ALL
