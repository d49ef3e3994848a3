-- uses: posted_lines
WITH steps AS (
    SELECT item_key, op AS from_op, lead(op) OVER in_order AS to_op,
        epoch_us(lead(ts) OVER in_order) - epoch_us(ts) AS micros
    FROM (SELECT DISTINCT item_key, doc_id, op, ts FROM posted_lines)
    WHERE op IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_key ORDER BY ts, doc_id)
)
SELECT from_op, to_op, count(*) AS transitions, count(DISTINCT item_key) AS item_count,
    avg(micros) / 3.6e9 AS mean_hours, count(*) / sum(count(*)) OVER (PARTITION BY from_op) AS share
FROM steps
WHERE to_op IS NOT NULL
GROUP BY from_op, to_op
