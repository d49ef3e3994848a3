-- uses: period_holdings, intake_lines, posted_lines
WITH taken_in AS (
    SELECT period, branch_id, h.item_key, amount, max(ts) AS received
    FROM period_holdings h LEFT JOIN intake_lines r ON r.item_key = h.item_key AND ts < period
    WHERE period < TIMESTAMP '3999-11-01'
    GROUP BY ALL
), aged AS (
    SELECT period, branch_id, amount, period::DATE - coalesce(
        max(ts) FILTER (op = 'approve'), max(ts) FILTER (op = 'assess'), received
    )::DATE AS age
    FROM taken_in h
    LEFT JOIN posted_lines p ON p.item_key = h.item_key AND ts > received AND ts < period
    GROUP BY period, branch_id, h.item_key, amount, received
)
SELECT period, branch_id,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
        WHEN age > 90 THEN '91+' ELSE 'unknown' END AS bucket,
    count(*) AS holdings, coalesce(sum(amount), 0) AS amount
FROM aged
GROUP BY ALL
