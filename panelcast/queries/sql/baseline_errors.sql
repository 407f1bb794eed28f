WITH errors AS (
    SELECT f.product, (f.lag_1 - f.revenue)::DOUBLE AS last_month,
           (f.lag_1 + f.lag_2 + f.lag_3)::DOUBLE / 3 - f.revenue::DOUBLE AS trailing_mean,
           (coalesce(p.revenue, 0) - f.revenue)::DOUBLE AS last_year
    FROM exact_features f
    LEFT JOIN exact_panel p ON p.branch = f.branch AND p.product = f.product AND p.date = f.date - INTERVAL 12 MONTH
    WHERE f.date >= DATE '2026-01-01'
)
SELECT method, CASE WHEN e.product IS NULL THEN 'total' ELSE 'product' END AS level,
       coalesce(e.product, 'All') AS product,
       count(*) AS n_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors UNPIVOT (error FOR method IN (last_month, trailing_mean, last_year)) e
GROUP BY GROUPING SETS ((method, e.product), (method))
