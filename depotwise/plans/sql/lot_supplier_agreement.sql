-- uses: supplier_reply_decode
WITH lines AS (
    FROM defect_line WHERE item_key <> '00000000-0000-0000-0000-000000000000'
), by_serial AS (
    SELECT item_key, min(supplier_id) AS supplier_id
    FROM lines l JOIN supplier_reply_decode r ON lower(l.sn) = lower(r.sn)
    WHERE supplier_id IS NOT NULL
    GROUP BY item_key
), votes AS (
    SELECT lot_id, supplier_id, count(DISTINCT item_key) AS items
    FROM lines JOIN by_serial USING (item_key)
    WHERE lot_id IS NOT NULL
    GROUP BY lot_id, supplier_id
)
SELECT lot_id, first(supplier_id ORDER BY items DESC, supplier_id) AS supplier_id,
    count(*) AS supplier_count, sum(items)::BIGINT AS known_items,
    max(items) / sum(items) AS agreement
FROM votes
GROUP BY lot_id
