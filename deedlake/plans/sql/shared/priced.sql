-- The typed sales with a usable price.
SELECT * FROM ${sales} WHERE isfinite(price) AND price > 0
