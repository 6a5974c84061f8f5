-- The badly written prices, longitudes and ids.
SELECT column_name, value, count(*) AS n
FROM ${cells}
WHERE CASE column_name
    WHEN 'price' THEN regexp_full_match(value, '\d+([.,]\d+)?') IS NOT TRUE
    WHEN 'long' THEN NOT regexp_full_match(value, '-?\d+([.,]\d+)?')
    WHEN 'id' THEN NOT regexp_full_match(value, '\d+')
END
GROUP BY ALL
