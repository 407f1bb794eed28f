WITH corrected AS (WITH export_rows AS (SELECT * FROM corrected_rows) SELECT * FROM (<<exact_monthly>>))
SELECT date, branch, product,
       CASE WHEN a.revenue IS NULL THEN 'insert' WHEN b.revenue IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       a.revenue::DOUBLE AS old_revenue, b.revenue::DOUBLE AS new_revenue
FROM exact_monthly a FULL JOIN corrected b USING (date, branch, product)
WHERE a.revenue IS DISTINCT FROM b.revenue
