-- uses: current_stock
WITH balances AS (
    SELECT item_key, sum(qty) AS qty, sum(amount) AS amount FROM current_stock GROUP BY item_key
), movements AS (
    SELECT item_key, op AS last_op, ts AS last_ts
    FROM receipt_line JOIN receipt_doc USING (doc_id)
    WHERE op IN ('intake', 'return', 'writeoff') AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY ts DESC, op DESC) = 1
)
SELECT item_key,
    CASE WHEN b.qty < 0 THEN 'negative'
        WHEN b.qty > 0 AND last_op IS NULL THEN 'undocumented'
        WHEN b.qty > 0 AND last_op IN ('return', 'writeoff') THEN 'not_released'
        WHEN coalesce(b.qty, 0) = 0 AND last_op = 'intake' THEN 'missing' END AS finding,
    coalesce(b.qty, 0) AS qty, coalesce(b.amount, 0) AS amount, last_op, last_ts
FROM balances b FULL JOIN movements USING (item_key)
WHERE item_key IS NOT NULL AND finding IS NOT NULL
