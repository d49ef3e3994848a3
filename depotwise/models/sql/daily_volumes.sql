-- Only the days with any volume.
SELECT op, ts::DATE AS day, count(DISTINCT item_key) AS actual
FROM receipt_line JOIN receipt_doc USING (doc_id)
WHERE op IS NOT NULL AND ts IS NOT NULL AND item_key IS NOT NULL
GROUP BY ALL
