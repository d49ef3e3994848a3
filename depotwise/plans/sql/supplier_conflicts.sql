-- uses: named_suppliers
SELECT product_id, serial, count(DISTINCT supplier_id) AS supplier_count,
    count(DISTINCT object_id) AS call_count, min(landed_at) AS first_seen,
    max(landed_at) AS last_seen, bool_or(in_call > 1) AS in_one_call
FROM (
    SELECT *, count(DISTINCT supplier_id) OVER (PARTITION BY product_id, serial, object_id) AS in_call
    FROM named_suppliers
)
GROUP BY product_id, serial
HAVING supplier_count > 1
