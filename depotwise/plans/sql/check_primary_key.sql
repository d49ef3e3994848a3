SELECT * FROM (
    SELECT 'territory' AS table_name, id4::VARCHAR AS key_value, count(*) AS row_count,
        count(DISTINCT t) AS distinct_rows
    FROM territory t GROUP BY id4
    UNION ALL SELECT 'product', product_id, count(*), count(DISTINCT t) FROM product t GROUP BY 2
    UNION ALL SELECT 'warehouse', warehouse_id, count(*), count(DISTINCT t) FROM warehouse t GROUP BY 2
    UNION ALL SELECT 'receipt_doc', doc_id, count(*), count(DISTINCT t) FROM receipt_doc t GROUP BY 2
    UNION ALL SELECT 'defect_doc', doc_id, count(*), count(DISTINCT t) FROM defect_doc t GROUP BY 2
)
WHERE row_count > 1 OR key_value IS NULL
