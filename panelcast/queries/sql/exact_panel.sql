-- Every branch, product and month; t counts the months from 1 to n.
WITH axes AS (
    SELECT list(DISTINCT branch) AS branches, list(DISTINCT product) AS products, min(date) AS first_month,
           date_diff('month', min(date), max(date)) + 1 AS n
    FROM exact_monthly
), grid AS (
    SELECT branch, product, (first_month + to_months(t::INTEGER - 1))::DATE AS date, t::INTEGER AS t, n::INTEGER AS n
    FROM axes, unnest(branches) b(branch), unnest(products) p(product), unnest(generate_series(1, n)) m(t)
)
SELECT branch, product, date, coalesce(revenue, 0) AS revenue, t, n
FROM grid LEFT JOIN exact_monthly USING (branch, product, date)
