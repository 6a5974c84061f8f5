-- One row per CSV record and sale column.
SELECT file_id, line_no, column_name, list_contains(names, column_name) AS in_header,
    nullif(fields[list_position(names, column_name)], '') AS value
FROM ${csv_lines}, ${sale_columns}
WHERE is_record
