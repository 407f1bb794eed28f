SELECT 'branch' AS level, branch, 'All' AS product, date, sum(revenue)::DOUBLE AS actual, sum(forecast) AS forecast
FROM timeline GROUP BY branch, date
UNION ALL SELECT 'product', 'All', product, date, sum(revenue)::DOUBLE, sum(forecast)
FROM timeline GROUP BY product, date
UNION ALL SELECT 'total', 'All', 'All', date, sum(revenue)::DOUBLE, sum(forecast) FROM timeline GROUP BY date
