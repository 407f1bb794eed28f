WITH sides AS (
    SELECT product, revenue, date < DATE '2026-01-01' AS train FROM exact_features
), shares AS (
    SELECT *, count(*) FILTER (train) OVER up_to / count(*) FILTER (train) OVER whole
              - count(*) FILTER (NOT train) OVER up_to / count(*) FILTER (NOT train) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY product), up_to AS (PARTITION BY product ORDER BY revenue)
)
SELECT product, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test,
       avg((revenue = 0)::INTEGER) FILTER (train) AS zero_share_train,
       avg((revenue = 0)::INTEGER) FILTER (NOT train) AS zero_share_test, max(abs(gap)) AS distance
FROM shares GROUP BY product HAVING n_train > 0 AND n_test > 0
