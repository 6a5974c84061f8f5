SELECT date_trunc('month', date)::DATE AS sale_month, count(*) AS n_sales, count(*) FILTER (days > 30) AS n_late,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(days) AS max_lag
FROM (
    SELECT date, (min(recorded_at)::DATE - date::DATE)::INTEGER AS days
    FROM ${changes}
    WHERE change_type = 'insert' AND id IS NOT NULL AND date IS NOT NULL
    GROUP BY id, date
)
GROUP BY ALL
