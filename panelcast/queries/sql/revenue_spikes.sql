WITH judged AS (
    SELECT branch, product, median(revenue::DECIMAL(30, 7)) AS middle
    FROM exact_panel WHERE revenue > 0 GROUP BY ALL HAVING count(*) >= 6
)
SELECT branch, product, date, p.revenue::DOUBLE AS revenue, middle::DOUBLE AS typical,
       p.revenue::DOUBLE / middle::DOUBLE AS ratio, p.revenue > 10 AS extreme
FROM exact_panel p JOIN judged USING (branch, product)
WHERE p.revenue > 5 * middle
