SELECT branch, product, date, revenue::DOUBLE AS revenue FROM exact_panel
