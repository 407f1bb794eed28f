-- seasons[t] is the season as it stood after month t.
WITH RECURSIVE smoothed(branch, product, last_month, y, t, level, trend, seasons) AS (
    SELECT branch, product, last_month, y, 12, list_avg(y[1:12]), (list_avg(y[13:24]) - list_avg(y[1:12])) / 12,
           list_transform(y[1:12], lambda x: x - list_avg(y[1:12]))
    FROM series_values WHERE len(y) >= 24
    UNION ALL
    SELECT branch, product, last_month, y, t + 1, new_level, 0.05 * (new_level - level) + 0.95 * trend,
           list_append(seasons, 0.2 * (y[t + 1] - new_level) + 0.8 * seasons[t - 11])
    FROM (SELECT *, 0.3 * (y[t + 1] - seasons[t - 11]) + 0.7 * (level + trend) AS new_level
         FROM smoothed WHERE t < len(y))
)
SELECT (last_month + to_months(ahead::INTEGER))::DATE AS date, branch, product,
       level + ahead * trend + seasons[t - 12 + ahead] AS forecast, ahead::INTEGER AS step
FROM smoothed, unnest(generate_series(1, 10)) s(ahead)
WHERE t = len(y)
