-- The text column `date` as a time, or null.
CASE WHEN regexp_full_match(date, '\d{8}T([01]\d|2[0-3])[0-5]\d[0-5]\d') THEN try_strptime(date, '%Y%m%dT%H%M%S') END
