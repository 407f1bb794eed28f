SELECT date, branch, product, sum(revenue)::DECIMAL(28, 6) AS revenue, count(*) AS n_rows FROM exact_dated GROUP BY ALL
