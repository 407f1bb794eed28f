SELECT code AS prod_num, own_name AS prod_name, file_month AS name_date
FROM labelled_rows
WHERE code IS NOT NULL AND file_month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code
    ORDER BY CASE WHEN year(file_month) = 2026 THEN file_month END NULLS LAST, file_month DESC, source_row) = 1
