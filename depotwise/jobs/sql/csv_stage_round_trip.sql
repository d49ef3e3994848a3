-- uses: current_stock
SELECT item_key, product_id, name, code, amount, qty
FROM current_stock LEFT JOIN (SELECT DISTINCT * FROM product) USING (product_id)
