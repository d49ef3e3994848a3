-- uses: posted_lines
SELECT item_key, op, doc_id, number, ts, sn
FROM posted_lines
WHERE op IN ('assess', 'approve') AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_key, op ORDER BY ts DESC, doc_id DESC, sn NULLS LAST) = 1
