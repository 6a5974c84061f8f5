WITH RECURSIVE cells AS (
    SELECT floor(lat * 256)::INTEGER AS cell_y, floor(long * 256)::INTEGER AS cell_x,
        count(DISTINCT id) AS n_properties
    FROM ${sales}
    WHERE id IS NOT NULL AND ${on_globe}
    GROUP BY ALL
), dense AS (
    SELECT * FROM cells QUALIFY n_properties > avg(n_properties) OVER ()
), touching AS (
    SELECT own.cell_y AS y, own.cell_x AS x, other.cell_y AS next_y, other.cell_x AS next_x
    FROM dense AS own
    JOIN dense AS other
        ON other.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1 AND abs(other.cell_x - own.cell_x) <= 1
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x FROM dense
    UNION
    SELECT cell_y, cell_x, n_properties, next_y, next_x FROM reached JOIN touching USING (y, x)
)
SELECT cell_y, cell_x, n_properties, min(y) AS area_y, min([y, x])[2] AS area_x, count(*) AS area_cells
FROM reached
GROUP BY ALL
