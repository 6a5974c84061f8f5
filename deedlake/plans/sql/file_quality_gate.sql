SELECT *, n_rejected / nullif(n_records, 0) AS reject_rate, coalesce(reject_rate <= 0.25, false) AS passed,
    CASE WHEN passed THEN n_records - n_rejected ELSE 0 END AS n_published
FROM ${file_outcomes}
