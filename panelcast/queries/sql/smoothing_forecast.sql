WITH RECURSIVE smoothed(branch, product, alpha, t, level, sse) AS (
    SELECT branch, product, tenths / 10, 1, y[1], 0::DOUBLE FROM series_values, unnest(generate_series(1, 9)) a(tenths)
    UNION ALL
    SELECT s.branch, s.product, alpha, p.t, level + alpha * (revenue::DOUBLE - level),
           sse + (revenue::DOUBLE - level) ** 2
    FROM smoothed s JOIN exact_panel p ON p.branch = s.branch AND p.product = s.product AND p.t = s.t + 1
), tied AS (
    SELECT branch, product, (last_month + INTERVAL 1 MONTH)::DATE AS date, alpha, sse, level AS forecast
    FROM smoothed JOIN series_values USING (branch, product)
    WHERE t = len(y)
    QUALIFY sse <= min(sse) OVER (PARTITION BY branch, product) * (1 + 1e-9)
)
SELECT * FROM tied QUALIFY alpha = min(alpha) OVER (PARTITION BY branch, product)
