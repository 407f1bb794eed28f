SELECT source_file, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\p{Z}]*')) AS n_blank,
       min(source_row) FILTER (cell IS NULL) AS first_null_row
FROM export_rows UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (reg, nama_kcu, nama_kantor, categori_produk, kinerja_2024, kinerja_2025, kinerja_2026))
GROUP BY ALL
