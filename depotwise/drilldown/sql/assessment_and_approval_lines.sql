SELECT doc_id, item_key, sn, op, ts, posted, copies
FROM defect_line JOIN (SELECT *, count(*) AS copies FROM defect_doc GROUP BY ALL) USING (doc_id)
WHERE op IN ('assess', 'approve') AND ts IS NOT NULL AND item_key IS NOT NULL
