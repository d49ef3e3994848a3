-- Stock of one period and status per branch and storehouse.
-- Rows whose warehouse is unknown or unnamed are shown under «Без склада».
WITH storehouses AS (
    SELECT DISTINCT warehouse_id, name FROM {warehouse}
)
SELECT
    s.branch_id,
    coalesce(w.name, 'Без склада') AS storehouse,
    count(DISTINCT s.item_key) AS item_count,
    CAST(sum(s.amount) AS DECIMAL(38, 2)) AS amount,
    CAST(sum(s.qty) AS DECIMAL(38, 3)) AS qty
FROM {stock} AS s
LEFT JOIN storehouses AS w USING (warehouse_id)
WHERE s.period = CAST(:period AS TIMESTAMP_NTZ) AND s.status_id = :status
GROUP BY 1, 2
HAVING sum(s.qty) > 0
