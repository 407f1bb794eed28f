SELECT run_id, branch, product, date, forecast, origin_month
FROM usable_entries JOIN forecast_runs USING (run_id)
WHERE counted AND run_status = 'done'
