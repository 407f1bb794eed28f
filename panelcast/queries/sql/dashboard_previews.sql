SELECT request_id, kind,
       (row_number() OVER (PARTITION BY request_id, kind ORDER BY branch, product, date))::INTEGER AS position,
       branch, product, date, coalesce(revenue::DOUBLE, forecast) AS value
FROM requested_rows
QUALIFY position <= 50
