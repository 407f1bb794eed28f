WITH marked AS (
    SELECT *, revenue != 0
              AND row_number() OVER (PARTITION BY date, branch, product, revenue ORDER BY source_row) > 1 AS is_copy
    FROM exact_dated
)
SELECT date, branch, product, count(*) - 1 AS n_extra, count(*) FILTER (is_copy) AS n_copies,
       coalesce(sum(revenue) FILTER (is_copy), 0)::DOUBLE AS copied_revenue, min(source_row) AS first_row
FROM marked GROUP BY ALL HAVING count(*) > 1
