SELECT source_row, measure_year, status, amount::DOUBLE AS amount, grouped_amount::DOUBLE AS grouped_amount
FROM cell_amounts
