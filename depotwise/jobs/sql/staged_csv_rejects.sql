-- uses: csv_records
WITH cells AS (
    SELECT object_id, record_no, feed, unnest(header) AS name, unnest(fields) AS text,
        generate_subscripts(fields, 1) AS place
    FROM csv_records
    WHERE len(fields) = len(header)
)
SELECT object_id, record_no, feed, 'value' AS reason,
    arg_min(name, place) AS column_name, arg_min(text, place) AS bad_value
FROM cells
WHERE text IS NOT NULL AND NOT CASE
    WHEN feed || '.' || name IN ('stock.period', 'defect_doc.ts')
        THEN coalesce(try_strptime(text, '%Y-%m-%d %H:%M:%S')::VARCHAR = text, false)
    WHEN feed = 'stock' AND name = 'amount' THEN regexp_full_match(text, '-?0*\d{1,16}(\.\d{1,2}0*)?')
    WHEN feed = 'stock' AND name = 'qty' THEN regexp_full_match(text, '-?0*\d{1,15}(\.\d{1,3}0*)?')
    WHEN feed = 'defect_doc' AND name = 'posted'
        THEN regexp_full_match(text, '-?\d+(\.0+)?') AND try_cast(text AS INT) IS NOT NULL
    ELSE true
END
GROUP BY object_id, record_no, feed
UNION ALL
SELECT object_id, record_no, feed, 'structure', NULL, NULL
FROM csv_records
WHERE NOT coalesce(len(fields) = len(header), false)
