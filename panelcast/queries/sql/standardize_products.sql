SELECT r.source_row, r.file_month AS date, r.reg AS region, r.nama_kcu AS kcu, r.nama_kantor AS branch,
       CASE WHEN r.code = 23 THEN 21 ELSE r.code END AS prod_num,
       CASE WHEN r.code = 23 THEN 'POSPAY MERCHANT'
            ELSE replace(coalesce(d.prod_name, r.own_name), 'EBATARA', 'BTNPOS') END AS product
FROM labelled_rows r LEFT JOIN product_dictionary d ON d.prod_num = r.code
WHERE r.file_month IS NOT NULL AND r.has_label
