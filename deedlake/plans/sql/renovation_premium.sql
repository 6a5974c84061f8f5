WITH unchecked AS ${rated}, ratios AS (
    SELECT year(date)::INTEGER AS sale_year, foi_renovado,
        rate / median(rate) FILTER (NOT foi_renovado) OVER (PARTITION BY year(date), zipcode, grade) AS ratio
    FROM ${served}
    WHERE zipcode IS NOT NULL AND isfinite(grade)
)
SELECT sale_year, count(*) AS n_renovated, count(ratio) AS n_matched, median(ratio) AS median_ratio
FROM ratios
WHERE foi_renovado
GROUP BY ALL
