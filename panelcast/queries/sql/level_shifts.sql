WITH cuts AS (
    SELECT branch, product, date AS shift_date, t, n, sum(revenue) OVER earlier AS sum_before,
           sum(revenue) OVER later AS sum_after,
           var_pop(revenue) OVER earlier * (t - 1) + var_pop(revenue) OVER later * (n - t + 1) AS squares,
           count(*) FILTER (revenue > 0) OVER (PARTITION BY branch, product) AS n_positive
    FROM exact_panel
    WINDOW earlier AS (PARTITION BY branch, product ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY branch, product ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT branch, product, shift_date, sum_before::DOUBLE / (t - 1) AS mean_before,
           sum_after::DOUBLE / (n - t + 1) AS mean_after
    FROM cuts WHERE t BETWEEN 7 AND n - 5 AND n_positive * 5 >= n * 4
    QUALIFY row_number() OVER (PARTITION BY branch, product ORDER BY squares, t) = 1
)
SELECT *, CASE WHEN mean_after > mean_before THEN 'up' ELSE 'down' END AS direction
FROM best
WHERE least(mean_before, mean_after) > 0 AND greatest(mean_before, mean_after) >= 2 * least(mean_before, mean_after)
