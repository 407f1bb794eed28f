WITH ranked AS (
    SELECT branch, product, amount, row_number() OVER ranking AS position, sum(amount) OVER ranking AS so_far,
           sum(amount) OVER () AS total
    FROM (SELECT branch, product, sum(revenue) AS amount
         FROM exact_panel WHERE t > n - 12 GROUP BY ALL HAVING amount > 0)
    WINDOW ranking AS (ORDER BY amount DESC, branch, product)
)
SELECT branch, product, amount::DOUBLE AS revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A' WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
