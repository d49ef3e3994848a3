-- uses: supplier_reply_decode
SELECT *, lower(sn) AS serial
FROM supplier_reply_decode
WHERE product_id IS NOT NULL AND sn IS NOT NULL AND supplier_id IS NOT NULL
