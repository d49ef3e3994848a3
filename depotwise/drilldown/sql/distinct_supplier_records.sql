-- uses: supplier_reply_decode
SELECT DISTINCT product_id, sn, supplier_id FROM supplier_reply_decode
