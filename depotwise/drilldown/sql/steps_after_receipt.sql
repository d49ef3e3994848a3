-- uses: assessment_and_approval_lines, receipt_times
SELECT item_key, received, doc_id, op, ts, copies
FROM assessment_and_approval_lines JOIN receipt_times USING (item_key)
WHERE posted = 1 AND ts > received
