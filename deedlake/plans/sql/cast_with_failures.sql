SELECT * EXCLUDE (written, names, is_null), coalesce(array_to_string(list_filter(
    names, lambda name, place: is_null[place] AND (to_json(written) ->> name) IS NOT NULL
), ','), '') AS failed_columns
FROM ${typed}
POSITIONAL JOIN (SELECT [*COLUMNS(*)] AS is_null FROM (SELECT COLUMNS(*) IS NULL FROM ${typed})),
    (SELECT list(column_name ORDER BY place) AS names FROM ${sale_columns})
