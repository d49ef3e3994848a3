-- uses: current_stock
SELECT branch_id, product_id, p.name AS product, code, item_key, w.name AS storehouse,
    sum(amount) AS amount, sum(qty) AS qty
FROM current_stock LEFT JOIN product p USING (product_id) LEFT JOIN warehouse w USING (warehouse_id)
GROUP BY ALL
