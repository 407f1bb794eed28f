WITH judged AS (
    SELECT *, CASE WHEN file_month IS NULL THEN 'bad_file_name' WHEN NOT has_label THEN 'no_label'
                   WHEN NOT has_branch THEN 'no_branch' WHEN bad_year IS NOT NULL THEN 'bad_amount' END AS reason
    FROM labelled_rows
    LEFT JOIN (SELECT source_row, min(measure_year) AS bad_year FROM used_cells WHERE status = 'bad' GROUP BY 1)
        USING (source_row)
)
SELECT source_row, source_file, reason,
       CASE reason WHEN 'bad_file_name' THEN source_file WHEN 'no_label' THEN categori_produk
                   WHEN 'no_branch' THEN nama_kantor
                   ELSE [kinerja_2024, kinerja_2025, kinerja_2026][bad_year - 2023] END AS bad_value
FROM judged
WHERE reason IS NOT NULL
