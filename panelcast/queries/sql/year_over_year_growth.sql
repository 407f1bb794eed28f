WITH summed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY branch, product, year(date) ORDER BY date) AS ytd FROM exact_panel
)
SELECT a.branch, a.product, a.date, a.revenue::DOUBLE AS revenue, b.revenue::DOUBLE AS prior_revenue,
       (a.revenue - b.revenue)::DOUBLE / nullif(abs(b.revenue), 0)::DOUBLE AS growth,
       a.ytd::DOUBLE AS ytd, b.ytd::DOUBLE AS prior_ytd,
       (a.ytd - b.ytd)::DOUBLE / nullif(abs(b.ytd), 0)::DOUBLE AS ytd_growth
FROM summed a JOIN summed b ON a.branch = b.branch AND a.product = b.product AND a.t = b.t + 12
