WITH rejected AS (
    SELECT regexp_replace(COLUMNS(*), '[\t-\r ]', '', 'g')
    FROM (SELECT raw.*, rule AS former_rule FROM ${judged} WHERE rule IS NOT NULL)
), replayed AS (
    SELECT id, date, zipcode, replace(regexp_replace(floors, '[^\d.,]', '', 'g'), ',', '.') AS floors,
        regexp_replace(COLUMNS(* EXCLUDE (id, date, zipcode, floors)), '^(-?\d+),(\d+)\z', '\1.\2')
    FROM rejected
)
SELECT * EXCLUDE (raw), raw.former_rule FROM (WITH raw_sales AS (FROM replayed) FROM ${accepted})
