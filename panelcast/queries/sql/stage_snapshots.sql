SELECT '01_raw_data' AS stage, count(file_month) AS n_rows, min(file_month) AS first_date, max(file_month) AS last_date,
       NULL::DOUBLE AS total_revenue
FROM labelled_rows
UNION ALL SELECT '02_product_mapping', count(*), min(date), max(date), NULL FROM standardize_products
UNION ALL SELECT '03_revenue_assignment', count(*), min(date), max(date), sum(revenue)::DOUBLE FROM exact_dated
UNION ALL SELECT '04_master_data', count(*), min(date), max(date), sum(revenue)::DOUBLE FROM exact_panel
UNION ALL SELECT '05_engineered_data', count(*), min(date), max(date), sum(revenue)::DOUBLE FROM exact_features
