-- Every request with each timeline row that it matches.
SELECT r.request_id, t.*
FROM timeline t, unnest(list_distinct([t.branch, 'All'])) b(choice),
     unnest(list_distinct([t.product, 'All'])) p(choice),
     report_requests r
WHERE coalesce(r.branch, 'All') = b.choice AND coalesce(r.product, 'All') = p.choice
  AND (r.start_date IS NULL OR r.end_date IS NULL OR t.date BETWEEN r.start_date AND r.end_date)
