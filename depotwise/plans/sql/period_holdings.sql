SELECT period, branch_id, item_key, min(product_id) AS product_id, sum(qty) AS qty,
    sum(amount) AS amount
FROM stock
WHERE item_key IS NOT NULL
GROUP BY period, branch_id, item_key
HAVING sum(stock.qty) > 0
