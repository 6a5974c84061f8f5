-- One row per value, as text, of the rows of `compared` that name a sale.
SELECT id, date, side, column_name, place, replace(value, '-0.0!', '0.0!') AS value
FROM (
    SELECT id, date, side, hex(zipcode) AS zipcode, COLUMNS(* EXCLUDE (id, date, side, zipcode))::VARCHAR || '!'
    FROM compared
    WHERE id IS NOT NULL AND date IS NOT NULL
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, date, side))))
JOIN ${sale_columns} USING (column_name)
