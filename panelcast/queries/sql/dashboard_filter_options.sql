WITH options AS (
    SELECT dimension, code + 1 AS position, label FROM label_codes
    UNION ALL SELECT unnest(['branch', 'product']), 0, 'All'
)
SELECT *, (SELECT min(date) FROM exact_features) AS range_start, (SELECT max(date) FROM current_forecasts) AS range_end
FROM options
