SELECT coalesce(month, 'all') AS scope, count(*) AS line_count, count(DISTINCT lower(sn)) AS serials
FROM defect_line
JOIN (SELECT DISTINCT doc_id, strftime(ts, '%Y-%m') AS month FROM defect_doc WHERE posted = 1)
    USING (doc_id)
WHERE sn IS NOT NULL AND month IS NOT NULL
GROUP BY ROLLUP (month)
