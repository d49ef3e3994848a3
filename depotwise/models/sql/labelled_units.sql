-- uses: named_suppliers
SELECT product_id, serial, any_value(supplier_id) AS actual_supplier, min(landed_at) AS first_seen
FROM named_suppliers
GROUP BY product_id, serial
HAVING count(DISTINCT supplier_id) = 1
