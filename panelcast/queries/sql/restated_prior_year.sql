WITH figures AS (
    SELECT branch, product, year(p.date) AS file_year, make_date(2025, month(p.date), 1) AS date, amount
    FROM standardize_products p
    ANTI JOIN quarantine_export_rows USING (source_row)
    LEFT JOIN (SELECT * FROM cell_amounts WHERE measure_year = 2025) USING (source_row)
    WHERE year(p.date) IN (2025, 2026)
), sums AS (
    SELECT branch, product, date, coalesce(sum(amount) FILTER (file_year = 2025), 0) AS earlier,
           coalesce(sum(amount) FILTER (file_year = 2026), 0) AS later
    FROM figures
    SEMI JOIN (SELECT branch, date FROM figures GROUP BY ALL HAVING count(DISTINCT file_year) = 2) USING (branch, date)
    GROUP BY ALL
)
SELECT branch, product, date, earlier::DOUBLE AS reported, later::DOUBLE AS restated,
       (later - earlier)::DOUBLE AS difference
FROM sums WHERE earlier != later
