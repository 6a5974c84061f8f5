-- The raw sales without ASCII white space.
SELECT regexp_replace(COLUMNS(*), '[\t-\r ]', '', 'g') FROM raw_sales
