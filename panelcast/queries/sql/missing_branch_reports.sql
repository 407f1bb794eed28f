SELECT branch, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS n_months,
       t_after IS NULL AS open_ended
FROM branch_coverage
WHERE t_before < t
GROUP BY branch, t_before, t_after
