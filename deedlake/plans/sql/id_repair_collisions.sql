SELECT number AS id, count(DISTINCT spelling) AS n_spellings, count(*) AS n_rows,
    min(spelling) AS first_spelling, max(spelling) AS last_spelling
FROM (SELECT id AS spelling, TRY_CAST(regexp_replace(id, '\D', '', 'g') AS BIGINT) AS number FROM ${stripped})
WHERE number IS NOT NULL
GROUP BY ALL
HAVING n_spellings > 1
