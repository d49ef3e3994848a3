-- uses: current_stock
SELECT * FROM current_stock
WHERE branch_id = 'd6ed4ec9-315a-11ec-9f07-025e7a19c3e8' AND status_id = 'defective'
