WITH raw_sales AS MATERIALIZED (SELECT * EXCLUDE (file_id) FROM ${csv_records}),
unchecked AS MATERIALIZED (SELECT * EXCLUDE (written) FROM ${typed}),
texts AS (
    SELECT column_name, count(value) AS n_written,
        count(*) FILTER (NOT regexp_full_match(value, '\d+([.,]\d+)?')) AS n_no_number
    FROM ${sale_columns} LEFT JOIN ${cells} USING (column_name)
    GROUP BY ALL
),
audits AS (
    SELECT count(*) FILTER (floors <> floor(floors)) AS fractional_floors,
        count(*) FILTER (floors <> floor(floors) AND sqft_basement <= 0) AS no_basement,
        count(*) FILTER (price <= 0) AS nonpositive_price,
        count(*) FILTER (price > 0 AND (sqft_living <= 0 OR sqft_lot <= 0)) AS nonpositive_area,
        count(*) FILTER (is_positive AND yr_built > year(date)) AS built_after_sale,
        count(*) FILTER (is_positive AND yr_built <= year(date) AND yr_renovated > 0 AND yr_renovated < yr_built)
            AS renovated_before_built,
        (SELECT count(*) FROM ${served}) AS kept
    FROM (SELECT *, price > 0 AND sqft_living > 0 AND sqft_lot > 0 AS is_positive FROM unchecked)
)
SELECT *, NULL::DOUBLE AS value FROM ${profile}
UNION ALL
SELECT 'summary', column_name, unnest(['mean', 'stddev', 'min', 'max']), n, unnest([mean, stddev, min, max])
FROM ${number_summaries} WHERE column_name = 'price'
UNION ALL
SELECT 'invalid_text', *, NULL FROM ${invalid_values}
UNION ALL
SELECT 'numeric_text', column_name, '*', n_no_number, NULL FROM texts
WHERE column_name NOT IN ('id', 'date', 'price', 'waterfront', 'view', 'long')
UNION ALL
SELECT 'cast_failure', column_name, '*', n_written - n_typed, NULL
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM unchecked) ON COLUMNS(*) INTO NAME column_name VALUE n_typed)
JOIN texts USING (column_name)
UNION ALL
SELECT 'audit', '*', item, n, NULL FROM (UNPIVOT audits ON COLUMNS(*) INTO NAME item VALUE n)
