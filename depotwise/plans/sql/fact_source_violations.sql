-- uses: current_stock
WITH findings AS (
    SELECT branch_id, 'nomenclatureguid' AS column_name, product_id AS bad_value, 'bad_guid' AS rule
    FROM current_stock
    WHERE NOT regexp_full_match(product_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    UNION ALL
    SELECT branch_id, 'product', name, 'too_long'
    FROM current_stock JOIN (SELECT DISTINCT * FROM product) USING (product_id)
    WHERE length(name) > 150
    UNION ALL
    SELECT branch_id, 'code', code, 'too_long'
    FROM current_stock JOIN (SELECT DISTINCT * FROM product) USING (product_id)
    WHERE length(code) > 7
    UNION ALL
    SELECT branch_id, 'storehouse', name, 'too_long'
    FROM current_stock JOIN (SELECT DISTINCT * FROM warehouse) USING (warehouse_id)
    WHERE length(name) > 80
)
SELECT column_name, bad_value, rule, count(*) AS stock_rows, count(DISTINCT branch_id) AS branches
FROM findings
GROUP BY ALL
