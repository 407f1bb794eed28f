SELECT date, categori_produk AS label, prod_num, product, product != own_name AS renamed, count(*) AS n_rows
FROM standardize_products JOIN labelled_rows USING (source_row)
GROUP BY ALL
