SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value NULLS LAST)::INTEGER AS rank,
    value, n, count(value) OVER (PARTITION BY column_name) AS n_distinct
FROM (SELECT column_name, value, count(*) AS n FROM ${cells} GROUP BY ALL)
QUALIFY rank <= 20
