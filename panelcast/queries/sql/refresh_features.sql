WITH corrected AS (WITH export_rows AS (SELECT * FROM corrected_rows) SELECT * FROM (<<engineered_features>>))
SELECT b.*, CASE WHEN a.revenue IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM corrected b LEFT JOIN engineered_features a USING (branch, product, date)
WHERE [a.revenue, a.lag_1, a.lag_2, a.lag_3] IS DISTINCT FROM [b.revenue, b.lag_1, b.lag_2, b.lag_3]
