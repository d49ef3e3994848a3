-- uses: current_stock
SELECT branch_id, status_id, product_id, sum(qty) AS qty, sum(amount) AS amount, count(*) AS row_count
FROM current_stock s
GROUP BY branch_id, status_id, product_id
HAVING sum(s.qty) > 0
