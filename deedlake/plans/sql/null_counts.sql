SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw_sales) UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
