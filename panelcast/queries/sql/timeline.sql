SELECT 'Actual' AS kind, branch, product, date, revenue, NULL::DOUBLE AS forecast FROM exact_features
UNION ALL SELECT 'Forecast', branch, product, date, NULL, forecast FROM current_forecasts
