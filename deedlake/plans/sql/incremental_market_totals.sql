WITH batches AS (SELECT DISTINCT date_trunc('month', recorded_at)::DATE AS batch_month FROM ${changes}),
deciding AS (
    SELECT * FROM batches JOIN ${changes} ON recorded_at < batch_month + INTERVAL 1 MONTH
    WHERE id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_month, id, date ORDER BY recorded_at DESC, change_id DESC) = 1
), states AS (
    SELECT batch_month, zipcode, price FROM (FROM batches, ${sales}) ANTI JOIN deciding USING (batch_month, id, date)
    UNION ALL
    SELECT batch_month, zipcode, price FROM deciding WHERE change_type <> 'delete'
)
SELECT batch_month, zipcode, count(*) AS n_sales, sum(price) AS total_price
FROM states
WHERE zipcode IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
