WITH RECURSIVE sightings AS (
    SELECT nama_kantor AS branch, nama_kcu AS kcu, count(*) AS n,
           trim(regexp_replace(upper(nama_kantor), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS folded
    FROM labelled_rows WHERE has_branch GROUP BY nama_kantor, nama_kcu
), shortened AS (
    SELECT DISTINCT kcu, folded, i, folded[:i - 1] || folded[i + 1:] AS rest
    FROM sightings, unnest(generate_series(1, length(folded))) u(i)
), links AS (
    SELECT a.folded AS one, b.folded AS other FROM shortened a JOIN shortened b USING (kcu, i, rest)
    UNION SELECT a.folded, b.folded FROM shortened a JOIN sightings b ON a.kcu = b.kcu AND a.rest = b.folded
    UNION SELECT b.folded, a.folded FROM shortened a JOIN sightings b ON a.kcu = b.kcu AND a.rest = b.folded
), reachable(folded, reached) AS (
    SELECT folded, folded FROM sightings
    UNION SELECT folded, other FROM reachable JOIN links ON one = reached
), names AS (
    SELECT branch, root, sum(n)::BIGINT AS n_rows
    FROM sightings JOIN (SELECT folded, min(reached) AS root FROM reachable GROUP BY ALL) USING (folded)
    GROUP BY ALL
)
SELECT branch, n_rows, first_value(branch) OVER (PARTITION BY root ORDER BY n_rows DESC, branch) AS standard_name,
       (count(*) OVER (PARTITION BY root))::INTEGER AS cluster_size
FROM names
