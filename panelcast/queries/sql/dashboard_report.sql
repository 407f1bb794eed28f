SELECT request_id, kind, date, coalesce(sum(revenue)::DOUBLE, sum(forecast)) AS value FROM requested_rows GROUP BY ALL
