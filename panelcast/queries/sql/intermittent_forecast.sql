WITH active AS (
    SELECT branch, product, t, revenue::DOUBLE AS size,
           (t - lag(t, 1, 0) OVER (PARTITION BY branch, product ORDER BY t))::DOUBLE AS waited
    FROM exact_panel JOIN sparse_series_profile USING (branch, product)
    WHERE revenue != 0 AND pattern IN ('intermittent', 'lumpy')
)
SELECT branch, product, smoothed_size, smoothed_interval, smoothed_size / smoothed_interval AS forecast
FROM (
    SELECT branch, product, list_reduce(list(size ORDER BY t), lambda s, x: s + 0.1 * (x - s)) AS smoothed_size,
           list_reduce(list(waited ORDER BY t), lambda s, x: s + 0.1 * (x - s)) AS smoothed_interval
    FROM active GROUP BY branch, product
)
