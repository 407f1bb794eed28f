SELECT e.run_id, e.product, date_diff('month', e.origin_month, e.date)::INTEGER AS step, p.revenue AS actual,
       e.forecast - p.revenue::DOUBLE AS error, (coalesce(o.revenue, 0) - p.revenue)::DOUBLE AS naive_error
FROM valid_entries e
JOIN exact_panel p ON p.branch = e.branch AND p.product = e.product AND p.date = e.date
LEFT JOIN exact_panel o ON o.branch = e.branch AND o.product = e.product
     AND o.date = date_trunc('month', e.origin_month)
WHERE step >= 1
