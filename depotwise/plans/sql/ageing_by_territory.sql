-- uses: stock_ageing_all_branches, branch_key_decode
WITH owners AS (
    SELECT guid, territory_id FROM branch JOIN branch_key_decode USING (id)
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY id) = 1
), parents AS (
    SELECT id4, id2, id3 FROM territory WHERE id2 IS NOT NULL AND id3 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id4 ORDER BY id2, id3) = 1
)
SELECT CASE grouping(id2, id3) WHEN 0 THEN 'district' WHEN 1 THEN 'division' ELSE 'total' END AS level,
    id2, id3, count(*) AS holdings, coalesce(sum(h.amount), 0) AS amount,
    count(*) FILTER (age_days > 30) AS overdue,
    coalesce(sum(h.amount) FILTER (age_days > 30), 0) AS overdue_amount, avg(age_days) AS mean_age
FROM stock_ageing_all_branches h
LEFT JOIN owners ON guid = branch_id
LEFT JOIN parents ON id4 = territory_id
GROUP BY ROLLUP (id2, id3)
HAVING count(*) > 0
