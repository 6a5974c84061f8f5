WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY attribute ORDER BY value)
            + count(*) OVER (PARTITION BY attribute, value) / 2 AS value_rank,
        rank() OVER (PARTITION BY attribute ORDER BY price)
            + count(*) OVER (PARTITION BY attribute, price) / 2 AS price_rank
    FROM (SELECT COLUMNS(* EXCLUDE (id, date, waterfront, zipcode))::DOUBLE FROM ${priced})
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (price))))
    WHERE isfinite(value)
)
SELECT column_name AS attribute, count(value) AS n,
    CASE WHEN min(value) < max(value) AND min(price) < max(price) THEN corr(value, price) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(value_rank, price_rank) END AS spearman
FROM ${sale_columns} LEFT JOIN ranked ON attribute = column_name
WHERE column_name NOT IN ('id', 'date', 'price', 'waterfront', 'zipcode')
GROUP BY column_name
