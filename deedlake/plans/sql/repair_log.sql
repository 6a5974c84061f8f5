SELECT column_name, to_json(raw) ->> column_name AS raw_value, repaired_value,
    count(*) AS n_rows, count(*) - count(rule) AS n_accepted
FROM ${judged} UNPIVOT (repaired_value FOR column_name IN (COLUMNS(* EXCLUDE (raw, sold_at, built, renovated, rule))))
WHERE raw_value <> repaired_value
GROUP BY ALL
