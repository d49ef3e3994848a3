WITH links AS (
    SELECT 'stock.product_id' AS child_column, product_id AS value,
        product_id IN (SELECT product_id FROM product) AS found
    FROM stock
    UNION ALL
    SELECT 'stock.warehouse_id', warehouse_id, warehouse_id IN (SELECT warehouse_id FROM warehouse)
    FROM stock
    UNION ALL
    SELECT 'receipt_line.doc_id', doc_id, doc_id IN (SELECT doc_id FROM receipt_doc) FROM receipt_line
    UNION ALL
    SELECT 'defect_line.doc_id', doc_id, doc_id IN (SELECT doc_id FROM defect_doc) FROM defect_line
    UNION ALL
    SELECT 'branch.city_id', city_id::VARCHAR, city_id IN (SELECT id FROM city) FROM branch
    UNION ALL
    SELECT 'branch.territory_id', territory_id::VARCHAR, territory_id IN (SELECT id4 FROM territory)
    FROM branch
    UNION ALL
    SELECT 'city.region_id', region_id::VARCHAR, region_id IN (SELECT id FROM geo_region) FROM city
), audited AS (
    SELECT unnest([
        'stock.product_id', 'stock.warehouse_id', 'receipt_line.doc_id', 'defect_line.doc_id',
        'branch.city_id', 'branch.territory_id', 'city.region_id'
    ]) AS child_column
)
SELECT a.child_column, count(l.child_column) AS child_rows,
    count(l.child_column) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM audited a LEFT JOIN links l USING (child_column)
GROUP BY a.child_column
