SELECT zipcode, year(date)::INTEGER AS sale_year,
    row_number() OVER (PARTITION BY zipcode, year(date) ORDER BY price DESC, date, id)::INTEGER AS rank,
    id, date, price
FROM (SELECT DISTINCT id, date, zipcode, price FROM ${priced})
WHERE COLUMNS(*) IS NOT NULL
QUALIFY rank <= 5
