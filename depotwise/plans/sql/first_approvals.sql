-- uses: posted_lines
SELECT a.item_key, assessed, min(ts) AS approved
FROM (SELECT item_key, min(ts) AS assessed FROM posted_lines WHERE op = 'assess' GROUP BY ALL) a
LEFT JOIN posted_lines p ON p.item_key = a.item_key AND op = 'approve' AND ts >= assessed
WHERE assessed IS NOT NULL
GROUP BY a.item_key, assessed
