WITH actuals AS (
    SELECT branch, product, last_month, sum(revenue) FILTER (year(date) = year(last_month))::DOUBLE AS actual_to_date,
           coalesce(sum(revenue) FILTER (year(date) = year(last_month) - 1), 0)::DOUBLE AS prior_year
    FROM (SELECT *, max(date) OVER () AS last_month FROM exact_panel)
    GROUP BY ALL
)
SELECT a.branch, a.product, actual_to_date, coalesce(sum(forecast), 0) AS forecast_rest,
       (12 - month(last_month) - count(forecast))::INTEGER AS months_uncovered,
       actual_to_date + forecast_rest AS outlook,
       prior_year, CASE WHEN prior_year > 0 THEN outlook / prior_year - 1 END AS growth
FROM actuals a
LEFT JOIN current_forecasts f
    ON f.branch = a.branch AND f.product = a.product AND f.date > last_month AND year(f.date) = year(last_month)
GROUP BY a.branch, a.product, last_month, actual_to_date, prior_year
