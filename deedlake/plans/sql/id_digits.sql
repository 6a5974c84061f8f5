SELECT * REPLACE (regexp_replace(id, '\D', '', 'g') AS id) FROM ${stripped}
