WITH matched AS (
    SELECT line_id, line_text,
           '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$' AS shape
    FROM forecast_lines WHERE line_text NOT IN ('', 'date,branch,product,forecast')
), split AS (
    SELECT line_id, regexp_matches(line_text, shape) AS fits,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM matched
), judged AS (
    SELECT *, CASE
        WHEN NOT fits THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[1] < '0001'
             OR TRY_CAST(f[1] AS DATE) IS NULL
            THEN 'bad_date'
        WHEN f[2] = '' OR f[3] = '' THEN 'no_key'
        WHEN NOT regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR isfinite(TRY_CAST(f[4] AS DOUBLE)) IS NOT TRUE THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, ok[1]::DATE AS date, ok[2] AS branch, ok[3] AS product, ok[4]::DOUBLE AS forecast
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM judged)
