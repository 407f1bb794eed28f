SELECT branch, product, date, CASE WHEN date < DATE '2026-01-01' THEN 'train' ELSE 'test' END AS split,
       (dense_rank() OVER (ORDER BY branch) - 1)::INTEGER AS branch_enc,
       (dense_rank() OVER (ORDER BY product) - 1)::INTEGER AS product_enc,
       f.month, f.lag_1, f.lag_2, f.lag_3, f.rolling_mean_3,
       (e.lag_1 + e.lag_2 + e.lag_3)::DOUBLE / 3 AS trailing_mean_3,
       f.revenue
FROM engineered_features f JOIN exact_features e USING (branch, product, date)
