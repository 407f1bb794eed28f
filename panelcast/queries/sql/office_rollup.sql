WITH branches AS (
    SELECT region, kcu, branch, date, sum(revenue) AS amount
    FROM exact_panel JOIN branch_hierarchy USING (branch) GROUP BY ALL
), nodes AS (
    SELECT 'branch' AS level, region, kcu, branch, date, amount, (amount != 0)::BIGINT AS n_active,
           sum(amount) OVER (PARTITION BY region, kcu, date) AS parent
    FROM branches
    UNION ALL
    SELECT 'kcu', region, kcu, 'All', date, sum(amount), count(*) FILTER (amount != 0),
           sum(sum(amount)) OVER (PARTITION BY region, date)
    FROM branches GROUP BY region, kcu, date
    UNION ALL
    SELECT 'region', region, 'All', 'All', date, sum(amount), count(*) FILTER (amount != 0),
           sum(sum(amount)) OVER (PARTITION BY date)
    FROM branches GROUP BY region, date
    UNION ALL
    SELECT 'total', 'All', 'All', 'All', date, sum(amount), count(*) FILTER (amount != 0), NULL
    FROM branches GROUP BY date
)
SELECT level, region, kcu, branch, date, amount::DOUBLE AS revenue, n_active,
       amount::DOUBLE / nullif(parent, 0)::DOUBLE AS share_of_parent
FROM nodes
