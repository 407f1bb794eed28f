WITH due AS (
    SELECT d.*, loaded_at FROM exact_dated d JOIN export_rows USING (source_row) WHERE date >= DATE '2025-01-01'
), branches AS (
    SELECT m.date, sum(revenue) FILTER (d.date = m.date AND loaded_at < closed) AS received,
           sum(revenue) FILTER (d.date < m.date AND loaded_at < closed) AS previous,
           sum(revenue) FILTER (d.date = m.date) AS final
    FROM (SELECT DISTINCT date, date + INTERVAL 1 MONTH + INTERVAL 10 DAY AS closed FROM due) m
    JOIN due d ON d.date BETWEEN m.date - INTERVAL 1 MONTH AND m.date
    GROUP BY m.date, branch
)
SELECT date, count(received) AS n_reported, count(previous) FILTER (received IS NULL) AS n_awaited,
       coalesce(sum(received), 0)::DOUBLE AS revenue_at_close,
       sum(coalesce(received, previous, 0))::DOUBLE AS estimate, sum(final)::DOUBLE AS final_revenue
FROM branches GROUP BY date
