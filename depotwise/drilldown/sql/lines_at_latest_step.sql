-- uses: assessment_and_approval_lines, receipt_times
SELECT item_key, op, ts, doc_id, posted, sn, copies
FROM assessment_and_approval_lines JOIN receipt_times USING (item_key)
QUALIFY ts = max(ts) FILTER (posted = 1 AND ts > received) OVER (PARTITION BY item_key, op)
