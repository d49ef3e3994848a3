-- uses: defective_stock_ageing, supplier_reply_decode
WITH fact AS (
    SELECT a.* EXCLUDE (storehouse, date_osnt), supplier_id AS supplier_uuid, storehouse, date_osnt
    FROM defective_stock_ageing a
    LEFT JOIN (SELECT DISTINCT product_id, sn, supplier_id FROM supplier_reply_decode)
        ON product_id = nomenclatureguid AND sn = serialnumber
)
SELECT * FROM fact
WHERE (
    length(product) > 150 OR length(code) > 7 OR length(storehouse) > 80 OR list_bool_or([
        NOT regexp_full_match(guid, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
        FOR guid IN [nomenclatureguid, supplier_uuid]
    ])
) IS NOT TRUE
