WITH states AS (
    SELECT *, CASE WHEN change_type <> 'delete'
        THEN struct_pack(*COLUMNS(* EXCLUDE (change_id, recorded_at, change_type))) END AS state
    FROM ${changes}
    WHERE id IS NOT NULL AND date IS NOT NULL
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id, date ORDER BY recorded_at, change_id)
)
SELECT change_id, count(state) OVER sale::INTEGER AS version, recorded_at AS valid_from,
    lead(recorded_at) OVER sale AS valid_to, * EXCLUDE (change_id, recorded_at, change_type, state)
FROM effective
WINDOW sale AS (PARTITION BY id, date ORDER BY recorded_at, change_id)
QUALIFY change_type <> 'delete'
