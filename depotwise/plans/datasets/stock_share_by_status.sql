-- How the value of each branch's stock on hand in one period divides among the statuses.
WITH on_hand AS (
    SELECT branch_id, status_id, sum(amount) AS amount
    FROM {stock}
    WHERE period = CAST(:period AS TIMESTAMP_NTZ) AND item_key IS NOT NULL
    GROUP BY branch_id, status_id, item_key
    HAVING sum(qty) > 0
), by_status AS (
    SELECT branch_id, status_id, count(*) AS items, coalesce(sum(amount), 0) AS amount
    FROM on_hand
    GROUP BY branch_id, status_id
), by_branch AS (
    SELECT branch_id, sum(amount) AS amount FROM by_status GROUP BY branch_id
)
SELECT s.*, try_divide(CAST(s.amount AS DOUBLE), CAST(b.amount AS DOUBLE)) AS share
FROM by_status AS s
JOIN by_branch AS b ON s.branch_id <=> b.branch_id
