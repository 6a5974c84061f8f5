-- The typed sales after every sale's last change.
WITH deciding AS (
    SELECT * FROM ${changes} WHERE id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY recorded_at DESC, change_id DESC) = 1
)
SELECT * FROM ${sales} ANTI JOIN deciding USING (id, date)
UNION ALL
SELECT * EXCLUDE (change_id, recorded_at, change_type) FROM deciding WHERE change_type <> 'delete'
