-- uses: current_stock
SELECT s.* EXCLUDE (period), p.name AS product, code, p.copies AS product_copies,
    w.name AS storehouse, w.copies AS warehouse_copies
FROM current_stock s
LEFT JOIN (SELECT *, count(*) AS copies FROM product GROUP BY ALL) p USING (product_id)
LEFT JOIN (SELECT *, count(*) AS copies FROM warehouse GROUP BY ALL) w USING (warehouse_id)
