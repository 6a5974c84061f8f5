SELECT file_id, line_no,
    CASE WHEN len(fields) < len(names) THEN 'too_few' WHEN len(fields) > len(names) THEN 'too_many'
        WHEN line = header THEN 'repeated_header' END AS problem,
    len(names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields, line
FROM ${csv_lines}
WHERE is_record AND problem IS NOT NULL
