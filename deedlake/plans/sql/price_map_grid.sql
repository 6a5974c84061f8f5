SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
    floor(long * cells_per_degree)::INTEGER AS cell_x, count(*) AS n_sales, median(rate) AS median_price_per_sqft
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM ${rated} WHERE ${on_globe})
GROUP BY ALL
