WITH texts AS (
    SELECT 'branch.name' AS source_column, name AS value FROM branch
    UNION ALL SELECT 'product.name', name FROM product
    UNION ALL SELECT 'product.code', code FROM product
    UNION ALL SELECT 'warehouse.name', name FROM warehouse
    UNION ALL SELECT 'defect_doc.number', number FROM defect_doc
    UNION ALL SELECT 'defect_line.sn', sn FROM defect_line
), profiled AS (
    SELECT unnest([
        'branch.name', 'product.name', 'product.code', 'warehouse.name', 'defect_doc.number',
        'defect_line.sn'
    ]) AS source_column
)
SELECT p.source_column, count(t.source_column) AS row_count,
    count(t.source_column) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length,
    count(*) FILTER (regexp_matches(value, '^[ \t\x{a0}]|[ \t\x{a0}]$')) AS padded,
    count(*) FILTER (regexp_matches(value, '[;"\r\n]')) AS need_quotes,
    count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS leading_zero
FROM profiled p LEFT JOIN texts t USING (source_column)
GROUP BY p.source_column
