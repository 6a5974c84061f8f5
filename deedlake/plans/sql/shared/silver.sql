-- The silver rows of the raw sales.
SELECT * EXCLUDE (raw) FROM ${accepted}
