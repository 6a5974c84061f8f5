SELECT *
FROM (
    SELECT id, regexp_full_match(COLUMNS(* EXCLUDE (id, date, price, waterfront, view, long)), '\d+([.,]\d+)?')
    FROM ${stripped}
)
WHERE list_contains([*COLUMNS(* EXCLUDE (id))], false)
