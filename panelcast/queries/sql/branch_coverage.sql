-- Every branch and month of the panel, with the nearest months up to and from it that the branch reported.
SELECT branch, date, t, max(covered) OVER (PARTITION BY branch ORDER BY t) AS t_before,
       min(covered) OVER (PARTITION BY branch ORDER BY t DESC) AS t_after
FROM (
    SELECT branch, date, t, max(CASE WHEN n_rows > 0 THEN t END) AS covered
    FROM exact_panel LEFT JOIN exact_monthly USING (branch, product, date)
    GROUP BY ALL
)
