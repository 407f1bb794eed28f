-- The usable forecast entries; counted marks the last that a run wrote for a series and month.
SELECT run_id, branch, product, date_trunc('month', target_month)::DATE AS date, forecast,
       row_number() OVER (PARTITION BY run_id, branch, product, date ORDER BY entry_id DESC) = 1 AS counted
FROM issued_forecasts
WHERE target_month IS NOT NULL AND branch IS NOT NULL AND product IS NOT NULL AND isfinite(forecast)
