-- uses: ingest_staged_once
WITH stored AS (
    FROM stock WHERE year(period) = 2023
), restated AS (
    SELECT * EXCLUDE (object_id) FROM ingest_staged_once WHERE year(period) = 2023
), compared AS (
    SELECT *, 0 AS change FROM (FROM stored INTERSECT ALL FROM restated)
    UNION ALL SELECT *, -1 FROM (FROM stored EXCEPT ALL FROM restated)
    UNION ALL SELECT *, 1 FROM (FROM restated EXCEPT ALL FROM stored)
)
SELECT period, branch_id, count(*) FILTER (change = 0) AS same_rows,
    count(*) FILTER (change = -1) AS removed_rows, count(*) FILTER (change = 1) AS added_rows,
    coalesce(sum(amount::DECIMAL(38, 2) * change), 0) AS amount_change
FROM compared
GROUP BY period, branch_id
