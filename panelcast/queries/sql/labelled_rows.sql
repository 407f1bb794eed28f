-- Every export row with its file's month and its label split into code and name.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(source_file, '(0[1-9]|1[0-2])[0-9]{2}\.xlsx')
                THEN make_date(2000 + source_file[3:4]::INTEGER, source_file[1:2]::INTEGER, 1) END AS file_month,
           coalesce(regexp_matches(categori_produk, '[^\t-\r\x{85}\p{Z}]'), false) AS has_label,
           coalesce(regexp_matches(nama_kantor, '[^\t-\r\x{85}\p{Z}]'), false) AS has_branch,
           TRY_CAST(regexp_extract(
               categori_produk, '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]{1,18})[\t-\r\x{85}\p{Z}]*\.', 1) AS BIGINT) AS code
    FROM export_rows
)
SELECT *, upper(regexp_replace(
    CASE WHEN code IS NULL THEN categori_produk ELSE substr(categori_produk, strpos(categori_produk, '.') + 1) END,
    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS own_name
FROM split
