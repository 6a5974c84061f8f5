-- Every file with its numbers of records and of rejected ones.
WITH raw_sales AS ${csv_records}
SELECT files.file_id, count(judged.file_id) AS n_records, count(rule) AS n_rejected
FROM (SELECT DISTINCT file_id FROM source_lines) AS files
LEFT JOIN ${judged} AS judged ON judged.file_id::BIGINT = files.file_id
GROUP BY ALL
