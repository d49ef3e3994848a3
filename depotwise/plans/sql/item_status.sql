-- uses: intake_lines, posted_lines
SELECT r.item_key, received,
    max(ts) FILTER (op = 'assess') AS assessed, max(ts) FILTER (op = 'approve') AS approved
FROM (SELECT item_key, max(ts) AS received FROM intake_lines GROUP BY item_key) r
LEFT JOIN posted_lines p ON p.item_key = r.item_key AND p.ts > r.received
GROUP BY r.item_key, received
