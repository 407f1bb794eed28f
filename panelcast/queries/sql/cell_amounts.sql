-- Every filled revenue cell with its status and its exact amount in both notations.
WITH cells AS (
    SELECT source_row, CAST(right(name, 4) AS INTEGER) AS measure_year,
           regexp_replace(cell, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS cell
    FROM export_rows UNPIVOT (cell FOR name IN (kinerja_2024, kinerja_2025, kinerja_2026))
), notations AS (
    SELECT *, [
        replace(cell, ',', '.'),
        CASE WHEN len(string_split(cell, ',')) = 2
             THEN replace(split_part(cell, ',', 1), '.', '') || '.' || split_part(cell, ',', 2)
             ELSE replace(cell, ',', '.') END
    ] AS texts
    FROM cells
), amounts AS (
    SELECT *, list_transform(texts, lambda t:
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND abs(TRY_CAST(t AS DOUBLE)) < 1e15
             THEN TRY_CAST(t AS DECIMAL(28, 6)) END) AS numbers
    FROM notations
)
SELECT source_row, measure_year,
       CASE WHEN cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'missing'
            WHEN numbers[1] IS NULL THEN 'bad' ELSE 'ok' END AS status,
       numbers[1] AS amount, numbers[2] AS grouped_amount
FROM amounts
