-- The raw sales after silver's text repairs, with the untouched row in `raw`.
SELECT * REPLACE (
    regexp_replace(id, '\D', '', 'g') AS id,
    regexp_replace(price, '^(\d+),(\d+)\z', '\1.\2') AS price,
    regexp_replace(long, '^(\d+),(\d+)\z', '\1.\2') AS long
)
FROM (SELECT regexp_replace(COLUMNS(*)::VARCHAR, '[\t-\r ]', '', 'g'), raw FROM raw_sales AS raw)
