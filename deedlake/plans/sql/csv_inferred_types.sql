SELECT file_id, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INTEGER)) = count(value) THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[\t-\r ]*(' || ${double_form} || ')[\t-\r ]*')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS n_values,
    count(*) FILTER (regexp_matches(value, '^0\d')) AS n_leading_zero
FROM (SELECT *, regexp_extract(value, '^[+-]?\d+\z') AS digits FROM ${csv_cells} WHERE in_header)
GROUP BY ALL
