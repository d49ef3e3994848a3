-- uses: receipt_times
SELECT *, (DATE '2023-03-01' - received::DATE)::INT AS days FROM receipt_times
