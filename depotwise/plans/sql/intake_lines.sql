SELECT item_key, ts
FROM receipt_line JOIN receipt_doc USING (doc_id)
WHERE op = 'intake' AND ts IS NOT NULL AND item_key IS NOT NULL
