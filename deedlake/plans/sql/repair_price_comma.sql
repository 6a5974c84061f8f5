SELECT * REPLACE (regexp_replace(price, '^(\d+),(\d+)\z', '\1.\2') AS price) FROM ${stripped}
