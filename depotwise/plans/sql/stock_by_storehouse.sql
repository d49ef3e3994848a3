-- uses: current_stock
SELECT branch_id, coalesce(name, 'Без склада') AS storehouse, count(DISTINCT item_key) AS item_count,
    sum(amount) AS amount, sum(qty) AS qty
FROM current_stock s LEFT JOIN (SELECT DISTINCT * FROM warehouse) USING (warehouse_id)
WHERE status_id = 'defective'
GROUP BY ALL
HAVING sum(s.qty) > 0
