WITH raw_sales AS ${csv_records}
SELECT CASE WHEN regexp_full_match(date, '\d{8}T\d{6}') THEN date[:6] ELSE 'unknown' END AS sale_month,
    coalesce(rule, 'accepted') AS outcome, count(*) AS n_records
FROM ${judged}
GROUP BY ALL
