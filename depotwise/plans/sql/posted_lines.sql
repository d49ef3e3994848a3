SELECT item_key, doc_id, number, op, ts, sn, trim(lower(sn), ' ' || chr(9) || chr(160)) AS serial
FROM defect_line JOIN defect_doc USING (doc_id)
WHERE posted = 1 AND item_key IS NOT NULL
