WITH RECURSIVE remaining AS (
    SELECT zipcode, rate, 0 AS removals FROM ${rated} WHERE zipcode IS NOT NULL
    UNION ALL
    SELECT zipcode, rate, removals + 1
    FROM (
        SELECT *, min(rate) OVER area < max(rate) OVER area
            AND abs(ln(rate) - avg(ln(rate)) OVER area) > 3 * stddev_samp(ln(rate)) OVER area AS far_out
        FROM remaining
        WINDOW area AS (PARTITION BY zipcode)
    )
    QUALIFY bool_or(far_out) OVER (PARTITION BY zipcode) AND NOT far_out
), stages AS (
    SELECT zipcode, removals, count(*) AS n, min(rate) AS low, max(rate) AS high FROM remaining GROUP BY ALL
)
SELECT zipcode, max(n) AS n_rows, min(n) AS n_kept, max(removals) AS rounds, max(low) AS low, min(high) AS high
FROM stages
GROUP BY ALL
