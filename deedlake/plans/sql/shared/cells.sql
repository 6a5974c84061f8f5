-- One row per field of the raw sales without white space.
SELECT column_name, value FROM ${stripped} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
