SELECT table_name, op, count(*) AS documents, count(*) FILTER (delay > 0) AS late_documents,
    quantile_cont(delay, 0.99) AS p99_days, max(delay)::INT AS max_days
FROM (
    SELECT *, greatest(loaded_at::DATE - ts::DATE, 0) AS delay
    FROM (
        SELECT 'receipt_doc' AS table_name, doc_id, op, ts, loaded_at FROM receipt_doc
        UNION
        SELECT 'defect_doc', doc_id, op, ts, loaded_at FROM defect_doc
    )
    WHERE ts IS NOT NULL AND loaded_at IS NOT NULL
)
GROUP BY table_name, op
