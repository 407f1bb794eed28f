SELECT branch, product, date AS last_date, (date + INTERVAL 1 MONTH)::DATE AS next_date,
       month(next_date)::INTEGER AS month,
       f.revenue::DOUBLE AS lag_1, f.lag_1::DOUBLE AS lag_2, f.lag_2::DOUBLE AS lag_3,
       (f.revenue + f.lag_1 + f.lag_2)::DOUBLE / 3 AS trailing_mean_3
FROM exact_features f
WINDOW series AS (PARTITION BY branch, product)
QUALIFY date = max(date) OVER series AND count(*) OVER series >= 3
