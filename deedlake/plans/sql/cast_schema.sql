SELECT * EXCLUDE (written) REPLACE (TRY_CAST(floor(floors) AS INTEGER) AS floors) FROM ${typed}
