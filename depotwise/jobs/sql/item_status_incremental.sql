-- uses: item_status
WITH first_receipts AS (
    SELECT item_key, max(ts) AS received
    FROM receipt_line JOIN receipt_doc USING (doc_id)
    WHERE op = 'intake' AND ts IS NOT NULL AND (loaded_at >= TIMESTAMP '2023-02-01') IS NOT TRUE
    GROUP BY item_key
), first_steps AS (
    SELECT item_key, op, ts
    FROM defect_line JOIN defect_doc USING (doc_id)
    WHERE posted = 1 AND (loaded_at >= TIMESTAMP '2023-02-01') IS NOT TRUE
), first_build AS (
    SELECT r.item_key, [received, max(ts) FILTER (op = 'assess'), max(ts) FILTER (op = 'approve')]
        AS times
    FROM first_receipts r LEFT JOIN first_steps s ON s.item_key = r.item_key AND ts > received
    GROUP BY r.item_key, received
)
SELECT item_status.*,
    CASE
        WHEN times IS NULL THEN 'inserted'
        WHEN times IS DISTINCT FROM [received, assessed, approved] THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM item_status LEFT JOIN first_build USING (item_key)
