-- uses: current_holdings
SELECT branch_id, item_key, max(ts) AS received, count(*) AS factor
FROM current_holdings
LEFT JOIN receipt_line l USING (item_key)
LEFT JOIN receipt_doc h ON h.doc_id = l.doc_id AND h.op = 'intake'
GROUP BY branch_id, item_key
