-- uses: lookup_keys, supplier_reply_decode, asked_keys
SELECT product_id, serial, count(object_id) AS times_asked, max(landed_at) AS last_asked
FROM (
    FROM lookup_keys
    EXCEPT
    SELECT product_id, sn FROM supplier_reply_decode WHERE supplier_id IS NOT NULL
)
LEFT JOIN asked_keys USING (product_id, serial)
GROUP BY product_id, serial
