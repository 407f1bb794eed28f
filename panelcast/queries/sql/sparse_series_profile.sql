WITH runs AS (
    SELECT *, t - coalesce(max(t) FILTER (revenue != 0) OVER (PARTITION BY branch, product ORDER BY t), 0) AS zero_run,
           abs(nullif(revenue, 0))::DOUBLE AS size
    FROM exact_panel
), measured AS (
    SELECT branch, product, count(size)::INTEGER AS n_active, min(date) FILTER (size > 0) AS first_active,
           max(date) FILTER (size > 0) AS last_active, max(zero_run) AS longest_zero_run,
           (max(t) - min(t) FILTER (size > 0) + 1) / count(size) AS mean_interval, var_pop(size) / avg(size) ** 2 AS cv2
    FROM runs GROUP BY branch, product
)
SELECT *, CASE WHEN n_active = 0 THEN 'empty' WHEN mean_interval < 1.32 AND cv2 < 0.49 THEN 'smooth'
               WHEN mean_interval < 1.32 THEN 'erratic' WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM measured
