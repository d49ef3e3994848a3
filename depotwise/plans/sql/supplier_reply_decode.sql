-- uses: answered_calls
SELECT object_id, record_no::INT AS record_no, landed_at,
    element ->> 'NomenclatureID' AS product_id,
    element ->> 'SN' AS sn,
    element ->> 'SupplierID' AS supplier_id
FROM (
    SELECT object_id, landed_at, unnest(elements) AS element,
        generate_subscripts(elements, 1) AS record_no
    FROM answered_calls
)
