WITH totals AS (
    SELECT product, date, t, sum(revenue) AS amount FROM exact_panel GROUP BY ALL
), trends AS (
    SELECT a.product, a.date, a.amount,
           sum(b.amount * CASE WHEN abs(a.t - b.t) = 6 THEN 1 ELSE 2 END)::DOUBLE / 24 AS trend
    FROM totals a JOIN totals b ON a.product = b.product AND abs(a.t - b.t) <= 6
    GROUP BY ALL HAVING count(*) = 13
), ratios AS (
    SELECT product, month(date)::INTEGER AS month, count(*)::INTEGER AS n_years,
           avg(amount::DOUBLE / trend) AS mean_ratio
    FROM trends WHERE trend > 0 GROUP BY ALL
)
SELECT *, mean_ratio / nullif(avg(mean_ratio) OVER (PARTITION BY product), 0) AS seasonal_index FROM ratios
