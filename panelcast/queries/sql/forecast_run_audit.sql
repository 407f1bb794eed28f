WITH series AS (
    SELECT run_id, count(*) AS n_usable, count(*) FILTER (NOT counted) AS n_repeats,
           count(*) FILTER (counted AND date_diff('month', origin_month, date) BETWEEN 1 AND horizon)
               < horizon AS short,
           count(*) FILTER (counted AND forecast < 0) AS n_negative
    FROM usable_entries JOIN forecast_runs USING (run_id)
    GROUP BY run_id, horizon, branch, product
), written AS (
    SELECT run_id, count(entry_id) AS n_entries
    FROM forecast_runs LEFT JOIN issued_forecasts USING (run_id) GROUP BY ALL
)
SELECT run_id, n_entries, (n_entries - coalesce(sum(n_usable), 0))::BIGINT AS n_unusable,
       coalesce(sum(n_repeats), 0)::BIGINT AS n_repeats, count(n_usable) AS n_series,
       count(*) FILTER (short) AS n_short_series, coalesce(sum(n_negative), 0)::BIGINT AS n_negative
FROM written LEFT JOIN series USING (run_id)
GROUP BY run_id, n_entries
