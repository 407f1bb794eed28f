WITH scores AS (
    SELECT branch, product, count(*)::INTEGER AS n_months, avg(abs(forecast - revenue::DOUBLE)) AS mae,
           sum(forecast - revenue::DOUBLE) / nullif(mae, 0) AS tracking_signal, min(date) AS first_paired
    FROM current_forecasts JOIN exact_panel USING (branch, product, date)
    GROUP BY branch, product
), changes AS (
    SELECT branch, product, date,
           abs(revenue - lag(revenue) OVER (PARTITION BY branch, product ORDER BY date)) AS change
    FROM exact_panel
)
SELECT branch, product, n_months, mae,
       mae / nullif(avg(change::DOUBLE) FILTER (date < first_paired), 0) AS scaled_error, tracking_signal,
       CASE WHEN tracking_signal > 4.5 THEN 'too_high' WHEN tracking_signal < -4.5 THEN 'too_low'
            ELSE 'ok' END AS verdict
FROM scores JOIN changes USING (branch, product)
GROUP BY branch, product, n_months, mae, tracking_signal
