WITH ranked AS (
    SELECT product, year(date)::INTEGER AS year, branch, sum(revenue) AS amount,
           (row_number() OVER (PARTITION BY product, year ORDER BY amount DESC, branch))::INTEGER AS position,
           sum(amount) OVER (PARTITION BY product, year) AS total
    FROM exact_panel GROUP BY product, year, branch HAVING amount > 0
)
SELECT a.product, a.year, a.position, a.branch, a.amount::DOUBLE AS revenue,
       a.amount::DOUBLE / a.total::DOUBLE AS share,
       b.position AS previous_position
FROM ranked a LEFT JOIN ranked b ON a.product = b.product AND a.branch = b.branch AND a.year = b.year + 1
WHERE a.position <= 10
