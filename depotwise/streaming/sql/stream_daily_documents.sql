SELECT ts::DATE AS day, op, count(*) AS doc_count, count(*) FILTER (posted = 1) AS posted_docs,
    count(*) FILTER (loaded_at > ts + INTERVAL 24 HOURS) AS late_docs
FROM (SELECT DISTINCT * FROM defect_doc)
GROUP BY ALL
