-- Statistics of the finite numbers in each raw column.
SELECT column_name, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS stddev,
    min(number) AS min, max(number) AS max
FROM ${sale_columns}
LEFT JOIN (
    SELECT column_name, TRY_CAST(value AS DOUBLE) AS number
    FROM ${cells}
    WHERE regexp_full_match(value, ${double_form}) AND isfinite(number)
) USING (column_name)
GROUP BY ALL
