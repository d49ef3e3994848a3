SELECT status_id, product_id, count(*) AS product_rows,
    sum(count(*)) OVER (PARTITION BY status_id) AS status_rows
FROM stock
WHERE status_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY status_id, product_id
