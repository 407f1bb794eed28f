WITH RECURSIVE steps(branch, product, date, step, forecast, previous, earlier) AS (
    SELECT branch, product, next_date, 1, trailing_mean_3, lag_1, lag_2 FROM latest_series_state
    UNION ALL
    SELECT branch, product, (date + INTERVAL 1 MONTH)::DATE, step + 1,
           (forecast + previous + earlier) / 3, forecast, previous
    FROM steps WHERE step < 10
)
SELECT date, branch, product, forecast, step FROM steps
