-- uses: latest_step_pairs
SELECT item_key, op, ts, count(*) AS pair_count, count(DISTINCT doc_id) AS doc_count,
    count(DISTINCT doc_id) FILTER (posted IS DISTINCT FROM 1) AS unposted_docs
FROM latest_step_pairs
GROUP BY item_key, op, ts
HAVING count(*) > 1
