SELECT p.branch, p.product, p.date, p.revenue::DOUBLE AS revenue,
       CASE WHEN a.t < b.t THEN (a.revenue * (b.t - p.t) + b.revenue * (p.t - a.t))::DOUBLE / (b.t - a.t)
            ELSE p.revenue::DOUBLE END AS filled_revenue,
       coalesce(a.t < b.t, false) AS imputed
FROM exact_panel p
JOIN branch_coverage c ON c.branch = p.branch AND c.t = p.t
LEFT JOIN exact_panel a ON a.branch = p.branch AND a.product = p.product AND a.t = c.t_before
LEFT JOIN exact_panel b ON b.branch = p.branch AND b.product = p.product AND b.t = c.t_after
