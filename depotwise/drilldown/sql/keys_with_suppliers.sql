-- uses: lookup_keys, distinct_supplier_records
SELECT k.*, supplier_id
FROM lookup_keys k
LEFT JOIN distinct_supplier_records r ON r.product_id = k.product_id AND r.sn = k.serial
