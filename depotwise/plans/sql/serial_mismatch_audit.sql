-- uses: posted_lines
SELECT item_key, count(DISTINCT serial) AS serial_count, min(serial) AS min_serial,
    max(serial) AS max_serial, count(DISTINCT doc_id) AS doc_count
FROM posted_lines
WHERE op IN ('assess', 'approve') AND serial <> ''
GROUP BY item_key
HAVING serial_count > 1
