SELECT branch, product, date, revenue,
       lag(revenue, 1) OVER series AS lag_1, lag(revenue, 2) OVER series AS lag_2, lag(revenue, 3) OVER series AS lag_3
FROM exact_panel
WINDOW series AS (PARTITION BY branch, product ORDER BY date)
QUALIFY lag_3 IS NOT NULL
