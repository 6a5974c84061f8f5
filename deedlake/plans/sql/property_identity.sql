WITH RECURSIVE signatures AS (
    SELECT DISTINCT id, lat, long, yr_built, sqft_lot
    FROM ${sales}
    WHERE isfinite(COLUMNS(['lat', 'long', 'sqft_lot'])) AND lat <> 0 AND long <> 0 AND yr_built <> 0 AND sqft_lot <> 0
), links AS (
    SELECT own.id, other.id AS other_id
    FROM signatures AS own JOIN signatures AS other USING (lat, long, yr_built, sqft_lot)
    WHERE own.id <> other.id
), reached AS (
    SELECT id, id AS other_id FROM ${sales} WHERE id IS NOT NULL
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT id, min(other_id) AS property_id, count(*) AS n_ids FROM reached GROUP BY ALL
