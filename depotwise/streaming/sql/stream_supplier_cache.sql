-- uses: named_suppliers
SELECT product_id, serial, first(supplier_id ORDER BY landed_at DESC, supplier_id) AS supplier_id,
    max(landed_at) AS answered_at, min(landed_at) AS first_seen
FROM named_suppliers
GROUP BY product_id, serial
