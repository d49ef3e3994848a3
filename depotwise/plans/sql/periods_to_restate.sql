-- uses: period_holdings
WITH events AS (
    SELECT item_key, op, ts, loaded_at
    FROM receipt_line JOIN receipt_doc USING (doc_id)
    WHERE op = 'intake'
    UNION ALL
    SELECT item_key, op, ts, loaded_at
    FROM defect_line JOIN defect_doc USING (doc_id)
    WHERE posted = 1 AND op IN ('assess', 'approve')
), latest AS (
    SELECT period, branch_id, h.item_key, with_late,
        max(ts) FILTER (op = 'intake') AS received, max(ts) FILTER (op = 'assess') AS assessed,
        max(ts) FILTER (op = 'approve') AS approved
    FROM (SELECT *, unnest([false, true]) AS with_late FROM period_holdings) h
    LEFT JOIN events e ON e.item_key = h.item_key AND ts < period
        AND (with_late OR loaded_at IS NULL OR loaded_at < period)
    WHERE period = date_trunc('month', period)
    GROUP BY ALL
), dated AS (
    SELECT *, CASE WHEN approved > received THEN approved WHEN assessed > received THEN assessed
        ELSE received END::DATE AS since
    FROM latest
), changed AS (
    SELECT period, branch_id
    FROM dated
    GROUP BY period, branch_id, item_key
    HAVING max(since) FILTER (with_late) IS DISTINCT FROM max(since) FILTER (NOT with_late)
)
SELECT period, count(*) AS holdings, count(DISTINCT branch_id) AS branches FROM changed GROUP BY period
