-- uses: defective_stock_ageing
SELECT * EXCLUDE (branch_id)
FROM defective_stock_ageing
WHERE branch_id = 'd6ed4ec9-315a-11ec-9f07-025e7a19c3e8'
