-- uses: current_stock
SELECT DISTINCT product_id, lower(sn) AS serial
FROM current_stock JOIN defect_line USING (item_key)
WHERE product_id IS NOT NULL AND sn IS NOT NULL
