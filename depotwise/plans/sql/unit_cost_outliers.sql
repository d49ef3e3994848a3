-- uses: current_stock
WITH positions AS (
    SELECT branch_id, product_id, item_key, sum(s.qty) AS qty, sum(s.amount) AS amount
    FROM current_stock s
    WHERE product_id IS NOT NULL AND item_key IS NOT NULL AND s.qty IS NOT NULL AND s.amount IS NOT NULL
    GROUP BY branch_id, product_id, item_key
    HAVING sum(s.qty) > 0 AND sum(s.amount) > 0
), costs AS (
    SELECT *,
        (((amount * 1000000)::HUGEINT // (qty * 1000)::HUGEINT + 5) // 10)::DECIMAL(36, 0) * 0.01
            AS unit_cost
    FROM positions
), usual AS (
    SELECT product_id, list(unit_cost ORDER BY unit_cost)[(count(*) + 1) // 2] AS usual_cost,
        count(*) AS peers
    FROM costs
    GROUP BY product_id
)
SELECT *, peers >= 3 AND (unit_cost > 10 * usual_cost OR 10 * unit_cost < usual_cost) AS outlier
FROM costs JOIN usual USING (product_id)
