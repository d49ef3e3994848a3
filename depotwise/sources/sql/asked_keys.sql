-- The distinct complete keys in each supplier call's request.
SELECT DISTINCT object_id, landed_at,
    element ->> 'nomenclatureGuid' AS product_id, element ->> 'serialNumber' AS serial
FROM (
    SELECT object_id, landed_at, unnest(
        json_extract(CASE WHEN json_valid(request) THEN request END, '$.requested_products[*]')
    ) AS element
    FROM landed_object
    WHERE feed = 'supplier'
)
WHERE product_id IS NOT NULL AND serial IS NOT NULL
