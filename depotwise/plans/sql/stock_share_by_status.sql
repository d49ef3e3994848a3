-- uses: current_stock
WITH on_hand AS (
    SELECT branch_id, status_id, coalesce(sum(amount), 0) AS value
    FROM current_stock
    WHERE item_key IS NOT NULL
    GROUP BY branch_id, status_id, item_key
    HAVING sum(qty) > 0
)
SELECT branch_id, status_id, count(*) AS items, sum(value) AS amount,
    sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY branch_id), 0) AS share
FROM on_hand
GROUP BY branch_id, status_id
