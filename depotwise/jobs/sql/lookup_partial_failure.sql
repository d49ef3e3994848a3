-- uses: answered_calls, asked_keys, named_suppliers
SELECT object_id,
    CASE
        WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN records > 0 THEN 'ok'
        WHEN records = 0 OR status = 204 THEN 'empty'
        ELSE 'bad_body'
    END AS outcome,
    count(serial)::INT AS keys_asked, (count(serial) - count(resolved))::INT AS keys_unresolved
FROM (SELECT DISTINCT object_id, status FROM landed_object WHERE feed = 'supplier')
LEFT JOIN (SELECT object_id, len(elements) AS records FROM answered_calls) USING (object_id)
LEFT JOIN asked_keys USING (object_id)
LEFT JOIN (SELECT DISTINCT object_id, product_id, sn AS serial, true AS resolved FROM named_suppliers)
    USING (object_id, product_id, serial)
GROUP BY object_id, status, records
