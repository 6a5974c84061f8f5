WITH cells AS (
    SELECT 'documents' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM documents) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer', *
    FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(c_acctbal = 0, 0, c_acctbal) AS c_acctbal) FROM customer)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(value = 0, 0, value) AS value) FROM events))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, regexp_replace(value, '[\t-\r ]', '', 'g') AS stripped, count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (stripped IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (stripped = ''), 0)::BIGINT AS n_empty,
    count(stripped) AS n_distinct, count(stripped) FILTER (n > 1) AS n_repeated
FROM information_schema.columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('documents', 'customer', 'events')
GROUP BY ALL
