WITH headers AS (
    SELECT DISTINCT object_id, feed, landed_at,
        list_filter(regexp_split_to_array(body, '\r?\n|\r$'), lambda line: line <> '')[1] AS header,
        string_split(header, ';') AS names,
        string_split(CASE feed
            WHEN 'stock' THEN 'period;branch_id;status_id;product_id;item_key;warehouse_id;amount;qty'
            WHEN 'defect_doc' THEN 'doc_id;number;op;ts;posted'
            WHEN 'product' THEN 'product_id;name;code'
        END, ';') AS expected
    FROM landed_object
)
SELECT feed, header, count(*) AS objects, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
    coalesce(array_to_string([n FOR n IN expected IF n NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], ','), '') AS extra_columns,
    list_filter(names, lambda n, i: n IN expected AND list_position(names, n) = i)
        <> [n FOR n IN expected IF n IN names] AS reordered
FROM headers
WHERE header IS NOT NULL AND expected IS NOT NULL
GROUP BY feed, header, names, expected
