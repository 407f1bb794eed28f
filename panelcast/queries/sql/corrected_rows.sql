-- The export rows with resent reports replaced, numbered so that original rows come first.
WITH newest AS (
    SELECT DISTINCT * FROM resent_rows
    WHERE nama_kantor IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY source_file, nama_kantor)
), combined AS (
    SELECT * FROM export_rows ANTI JOIN newest USING (source_file, nama_kantor)
    UNION ALL BY NAME SELECT * FROM newest
)
SELECT * EXCLUDE (revision) REPLACE (row_number() OVER (ORDER BY revision IS NOT NULL, source_row) AS source_row)
FROM combined
