SELECT *, count(DISTINCT date) OVER (PARTITION BY id) AS n_sales, min(date) OVER (PARTITION BY id) AS first_date
FROM ${sales}
WHERE id IS NOT NULL
QUALIFY ${recency} = 1
