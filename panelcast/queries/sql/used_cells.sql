-- The cells that a row's file books, empty ones included.
SELECT r.source_row, y.measure_year, make_date(y.measure_year, month(r.file_month), 1) AS date, c.status, c.amount
FROM labelled_rows r
JOIN (VALUES (2025, 2024), (2025, 2025), (2026, 2026)) y(file_year, measure_year) ON y.file_year = year(r.file_month)
LEFT JOIN cell_amounts c ON c.source_row = r.source_row AND c.measure_year = y.measure_year
