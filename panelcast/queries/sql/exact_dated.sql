SELECT source_row, c.date, p.branch, p.product, coalesce(c.amount, 0) AS revenue
FROM used_cells c JOIN standardize_products p USING (source_row) ANTI JOIN quarantine_export_rows USING (source_row)
