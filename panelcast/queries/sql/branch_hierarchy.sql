WITH placed AS (
    SELECT * FROM standardize_products SEMI JOIN exact_dated USING (source_row)
    WHERE regexp_matches(region, '[^\t-\r\x{85}\p{Z}]') AND regexp_matches(kcu, '[^\t-\r\x{85}\p{Z}]')
), latest AS (
    SELECT branch, first(region ORDER BY date DESC, source_row) AS region,
           first(kcu ORDER BY date DESC, source_row) AS kcu,
           count(DISTINCT (p.region, p.kcu)) AS n_placements,
           count(DISTINCT (date, p.region, p.kcu)) > count(DISTINCT date) AS shared_name
    FROM placed p GROUP BY branch
)
SELECT branch, coalesce(region, 'UNKNOWN') AS region, coalesce(kcu, 'UNKNOWN') AS kcu,
       coalesce(n_placements, 0)::INTEGER AS n_placements, coalesce(shared_name, false) AS shared_name
FROM (SELECT DISTINCT branch FROM exact_dated) LEFT JOIN latest USING (branch)
