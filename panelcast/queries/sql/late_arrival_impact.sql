WITH timed AS (
    SELECT d.*, loaded_at >= date + INTERVAL 1 MONTH + INTERVAL 10 DAY AS late,
           date_diff('day', (date + INTERVAL 1 MONTH + INTERVAL 9 DAY)::DATE, loaded_at::DATE) AS days_late
    FROM exact_dated d JOIN export_rows USING (source_row)
    WHERE date >= DATE '2025-01-01'
)
SELECT date, product, count(*) AS n_rows, count(*) FILTER (late) AS n_late,
       count(DISTINCT branch) FILTER (late) AS n_late_branches,
       coalesce(sum(revenue) FILTER (NOT late), 0)::DOUBLE AS revenue_at_close, sum(revenue)::DOUBLE AS final_revenue,
       coalesce(max(days_late) FILTER (late), 0)::INTEGER AS max_days_late
FROM timed GROUP BY ALL
