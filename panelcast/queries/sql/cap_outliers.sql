WITH RECURSIVE passes(branch, product, pass, kept) AS (
    SELECT branch, product, 0, list(revenue) FROM master_panel WHERE revenue > 0 GROUP BY branch, product
    UNION ALL
    SELECT branch, product, pass + 1, list_filter(kept, lambda x: x <= list_avg(kept) + 3 * list_stddev_samp(kept))
    FROM passes
    WHERE list_max(kept) > list_min(kept) AND list_max(kept) > list_avg(kept) + 3 * list_stddev_samp(kept)
)
SELECT branch, product, date, revenue, least(revenue, min(list_max(kept))) AS capped_revenue,
       min(pass) FILTER (revenue > list_max(kept)) AS dropped_in
FROM master_panel LEFT JOIN passes USING (branch, product)
GROUP BY branch, product, date, revenue
