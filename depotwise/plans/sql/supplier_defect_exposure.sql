-- uses: stock_ageing_all_branches, named_suppliers
WITH latest AS (
    SELECT product_id, sn AS serial, supplier_id FROM named_suppliers
    QUALIFY row_number() OVER (PARTITION BY product_id, sn ORDER BY landed_at DESC, supplier_id) = 1
)
SELECT supplier_id, count(*) AS holdings, count(DISTINCT branch_id) AS branches,
    count(DISTINCT product_id) AS products, coalesce(sum(h.amount), 0) AS amount,
    coalesce(sum(h.amount) FILTER (age_days > 30), 0) AS overdue_amount, max(age_days) AS max_age
FROM stock_ageing_all_branches h LEFT JOIN latest USING (product_id, serial)
GROUP BY supplier_id
