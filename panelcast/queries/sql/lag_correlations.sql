WITH deviations AS (
    SELECT branch, product, t, (revenue * n - sum(revenue) OVER (PARTITION BY branch, product))::DOUBLE / n AS deviation
    FROM exact_panel
), pairs AS (
    SELECT a.product, a.t - b.t AS lag_months, count(*) AS n_pairs, sum(a.deviation * b.deviation) AS together
    FROM deviations a JOIN deviations b ON a.branch = b.branch AND a.product = b.product AND a.t - b.t BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT product, lag_months, n_pairs, together / nullif(squares, 0) AS correlation
FROM pairs JOIN (SELECT product, sum(deviation * deviation) AS squares FROM deviations GROUP BY ALL) USING (product)
