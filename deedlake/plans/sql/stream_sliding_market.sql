SELECT zipcode, date_trunc('week', date)::TIMESTAMP - to_weeks(weeks_back) AS period_start, count(*) AS n_sales,
    avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM ${priced} WHERE zipcode IS NOT NULL AND date IS NOT NULL)
GROUP BY ALL
