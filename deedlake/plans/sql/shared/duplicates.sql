-- The raw rows that repeat once white space is removed.
SELECT *, count(*) AS n_copies FROM ${stripped} GROUP BY ALL HAVING count(*) > 1
