SELECT * REPLACE (regexp_replace(long, '^(\d+),(\d+)\z', '\1.\2') AS long) FROM ${stripped}
