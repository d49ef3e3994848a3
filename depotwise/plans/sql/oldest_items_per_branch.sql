-- uses: stock_ageing_all_branches
SELECT branch_id, row_number() OVER (
        PARTITION BY branch_id ORDER BY age_days DESC, amount DESC NULLS LAST, item_key
    )::INT AS place,
    item_key, p.name AS product, age_days, amount
FROM stock_ageing_all_branches LEFT JOIN (SELECT DISTINCT * FROM product) p USING (product_id)
WHERE branch_id IS NOT NULL AND age_days IS NOT NULL
QUALIFY place <= 10
