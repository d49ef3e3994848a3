-- uses: posted_lines
WITH returned AS (
    SELECT product_id, serial, min(ts) AS ts
    FROM posted_lines
    JOIN (SELECT item_key, min(product_id) AS product_id FROM stock GROUP BY ALL) USING (item_key)
    WHERE op = 'assess' AND ts IS NOT NULL AND length(serial) >= 8 AND product_id IS NOT NULL
    GROUP BY product_id, serial, item_key
), gaps AS (
    SELECT *, ts::DATE - lag(ts::DATE) OVER (PARTITION BY product_id, serial ORDER BY ts) AS gap
    FROM returned
)
SELECT product_id, serial, count(*) AS return_count, min(ts) AS first_return,
    max(ts) AS last_return, min(gap)::INT AS min_gap_days
FROM gaps
GROUP BY product_id, serial
HAVING count(*) > 1
