WITH per_row AS (
    SELECT source_row, sum(c.amount) FILTER (u.date IS NOT NULL) AS used,
           sum(c.amount) FILTER (u.date IS NULL) AS unused
    FROM cell_amounts c LEFT JOIN used_cells u USING (source_row, measure_year)
    GROUP BY ALL
)
SELECT r.source_file, count(*) AS n_rows, count(reason) AS n_rejected,
       coalesce(sum(used) FILTER (reason IS NULL), 0)::DOUBLE AS booked_revenue,
       coalesce(sum(used) FILTER (reason IS NOT NULL), 0)::DOUBLE AS rejected_revenue,
       coalesce(sum(unused), 0)::DOUBLE AS ignored_revenue
FROM export_rows r LEFT JOIN per_row USING (source_row) LEFT JOIN quarantine_export_rows USING (source_row)
GROUP BY ALL
