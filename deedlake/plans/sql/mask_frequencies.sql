SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, padrao NULLS LAST) AS rank
FROM (SELECT column_name, ${mask} AS padrao, count(*) AS n FROM ${cells} GROUP BY ALL)
