SELECT run_id, product, step, count(*) AS n_rows, avg(abs(error)) AS mae, avg(error) AS bias,
       sum(abs(error)) / nullif(sum(abs(actual)), 0)::DOUBLE AS wape, avg(abs(naive_error)) AS naive_mae
FROM scored_entries GROUP BY ALL
