-- The fact without its supplier, for every branch.
-- uses: current_stock, latest_step_pairs
WITH balances AS (
    SELECT branch_id, product_id, item_key, w.name AS storehouse, any_value(p.name) AS product,
        any_value(p.code) AS code, sum(amount) AS amount, max(h.ts) AS received
    FROM current_stock
    LEFT JOIN product p USING (product_id)
    LEFT JOIN warehouse w USING (warehouse_id)
    LEFT JOIN receipt_line USING (item_key)
    LEFT JOIN (FROM receipt_doc WHERE op = 'intake') h USING (doc_id)
    WHERE status_id = 'defective'
    GROUP BY branch_id, product_id, item_key, w.name
    HAVING sum(qty) > 0
)
SELECT branch_id, TIMESTAMP '2023-03-01 00:30:00' AS load_date, product,
    product_id AS nomenclatureguid, lower(coalesce(a.sn, b.sn)) AS serialnumber, code,
    a.document AS doc_op, a.ts AS date_doc_op, b.document AS doc_sog, b.ts AS date_doc_sog,
    (DATE '2023-03-01' - coalesce(b.ts, a.ts, received)::DATE)::INT AS time_since_last_status,
    amount AS sum_with_out_vat, storehouse, received AS date_osnt
FROM balances
LEFT JOIN (FROM latest_step_pairs WHERE op = 'assess') a USING (item_key)
LEFT JOIN (FROM latest_step_pairs WHERE op = 'approve') b USING (item_key)
