SELECT standard_name AS branch, product, date, sum(revenue)::DOUBLE AS revenue, count(*) AS n_spellings
FROM exact_panel JOIN branch_name_clusters USING (branch)
GROUP BY standard_name, product, date
