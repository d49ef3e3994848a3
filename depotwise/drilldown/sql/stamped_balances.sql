-- uses: current_holdings
SELECT *, TIMESTAMP '2023-03-01 00:30:00' AS load_date FROM current_holdings
