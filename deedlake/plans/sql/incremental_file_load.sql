WITH contents AS (SELECT file_id, list(line ORDER BY line_no) AS lines FROM source_lines GROUP BY ALL),
firsts AS (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY lines), file_id) AS same_as FROM contents)
SELECT file_id, CASE WHEN same_as IS NULL THEN 'loaded' ELSE 'resend' END AS status, same_as,
    CASE WHEN same_as IS NULL THEN n_records - n_rejected ELSE 0 END AS n_loaded
FROM firsts JOIN ${file_outcomes} USING (file_id)
