SELECT branch, product, max(date) AS last_month, list(revenue ORDER BY date) AS y FROM master_panel GROUP BY ALL
