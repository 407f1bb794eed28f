SELECT branch, product, date, f.revenue::DOUBLE AS revenue,
       f.lag_1::DOUBLE AS lag_1, f.lag_2::DOUBLE AS lag_2, f.lag_3::DOUBLE AS lag_3,
       (f.revenue + f.lag_1 + f.lag_2)::DOUBLE / 3 AS rolling_mean_3,
       month(date)::INTEGER AS month, year(date)::INTEGER AS year
FROM exact_features f
