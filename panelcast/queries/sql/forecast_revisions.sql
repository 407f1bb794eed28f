SELECT branch, product, date, run_id, lag(run_id) OVER runs AS previous_run_id,
       forecast, lag(forecast) OVER runs AS previous_forecast, forecast - previous_forecast AS difference,
       difference / nullif(abs(previous_forecast), 0) AS relative_difference
FROM valid_entries
WINDOW runs AS (PARTITION BY branch, product, date ORDER BY origin_month, run_id)
QUALIFY previous_run_id IS NOT NULL
