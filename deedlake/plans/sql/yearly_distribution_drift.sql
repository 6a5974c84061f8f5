WITH cells AS (
    SELECT *
    FROM (
        SELECT year(date) AS own_year, price, sqft_living, sqft_lot, grade, yr_built::DOUBLE AS yr_built
        FROM ${sales}
    )
    UNPIVOT (value FOR column_name IN (price, sqft_living, sqft_lot, grade, yr_built))
    WHERE isfinite(value) AND own_year IS NOT NULL
), counts AS (
    SELECT column_name, sale_year, value, count(*) FILTER (own_year = sale_year) AS own,
        count(*) FILTER (own_year < sale_year) AS previous
    FROM (SELECT *, unnest([own_year, own_year + 1])::INTEGER AS sale_year FROM cells)
    GROUP BY ALL
), shares AS (
    SELECT column_name, sale_year, sum(own) OVER pair::BIGINT AS n, sum(previous) OVER pair::BIGINT AS n_previous,
        sum(own) OVER (pair ORDER BY value) AS up_to, sum(previous) OVER (pair ORDER BY value) AS previous_up_to
    FROM counts
    WINDOW pair AS (PARTITION BY column_name, sale_year)
)
SELECT column_name, sale_year, n, n_previous, max(abs(up_to / n - previous_up_to / n_previous)) AS max_gap
FROM shares
WHERE n > 0 AND n_previous > 0
GROUP BY ALL
