-- uses: stock_status_ageing, supplier_reply_decode
SELECT a.* EXCLUDE (storehouse, date_osnt), supplier_id AS supplier_uuid, storehouse, date_osnt
FROM stock_status_ageing a
LEFT JOIN (SELECT DISTINCT product_id, sn, supplier_id FROM supplier_reply_decode)
    ON product_id = nomenclatureguid AND sn = serialnumber
