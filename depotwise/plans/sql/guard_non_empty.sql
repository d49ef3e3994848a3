-- uses: csv_records, staged_csv_rejects
SELECT object_id, f.feed, count(r.record_no) AS record_count, count(reason) AS bad_records,
    CASE WHEN record_count = 0 THEN 'skip' WHEN bad_records > 0 THEN 'refuse' ELSE 'load' END
        AS decision
FROM (SELECT DISTINCT object_id, feed FROM landed_object) f
LEFT JOIN csv_records r USING (object_id)
LEFT JOIN staged_csv_rejects USING (object_id, record_no)
WHERE f.feed IN ('stock', 'defect_doc', 'product')
GROUP BY object_id, f.feed
