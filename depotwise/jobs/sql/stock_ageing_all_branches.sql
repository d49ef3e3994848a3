-- uses: current_holdings, item_status, posted_lines
WITH serials AS (SELECT item_key, op, ts, min(lower(sn)) AS sn FROM posted_lines GROUP BY ALL)
SELECT branch_id, h.item_key, product_id, coalesce(a.sn, b.sn) AS serial, qty, amount,
    received, assessed, approved,
    (DATE '2023-03-01' - coalesce(approved, assessed, received)::DATE)::INT AS age_days
FROM current_holdings h
LEFT JOIN item_status s ON s.item_key = h.item_key
LEFT JOIN serials a ON a.item_key = h.item_key AND a.op = 'assess' AND a.ts = assessed
LEFT JOIN serials b ON b.item_key = h.item_key AND b.op = 'approve' AND b.ts = approved
