SELECT kind, date, coalesce(sum(revenue)::DOUBLE, sum(forecast)) AS value FROM timeline GROUP BY ALL
