-- The lines that are not blank, with their fields and those of their file's header.
SELECT *, line_no > min(line_no) OVER file AS is_record, first(line) OVER file AS header,
    first(fields) OVER file AS names
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM source_lines
    WHERE trim(line, ' ') <> ''
)
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
