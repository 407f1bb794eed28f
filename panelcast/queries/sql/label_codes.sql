SELECT dimension, label, (row_number() OVER (PARTITION BY dimension ORDER BY label) - 1)::INTEGER AS code
FROM (
    SELECT 'branch' AS dimension, branch AS label FROM exact_features
    UNION SELECT 'product', product FROM exact_features
)
