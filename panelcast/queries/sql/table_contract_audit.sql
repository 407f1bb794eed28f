SELECT stage AS table_name, n_rows, 0::BIGINT AS n_incomplete, 0::BIGINT AS n_repeated,
       first_date, last_date, total_revenue
FROM stage_snapshots
