-- uses: ingest_staged_once
SELECT period::DATE AS period_date, branch_id, count(*) AS row_count, sum(amount) AS amount,
    sum(qty) AS qty
FROM (
    FROM stock WHERE year(period) IS DISTINCT FROM 2023
    UNION ALL
    SELECT * EXCLUDE (object_id) FROM ingest_staged_once WHERE year(period) = 2023
)
GROUP BY ALL
