-- uses: period_holdings
WITH months AS (
    SELECT unnest(range(DATE '2021-04-01', DATE '2023-03-01', INTERVAL 1 MONTH)) AS month_start
), at_start AS (
    SELECT * FROM period_holdings JOIN months ON period = month_start
), at_end AS (
    SELECT * FROM period_holdings JOIN months ON period = month_start + INTERVAL 1 MONTH
)
SELECT coalesce(a.month_start, b.month_start)::DATE AS month_start,
    coalesce(a.branch_id, b.branch_id) AS branch_id, count(a.qty) AS opening,
    count(*) FILTER (a.qty IS NULL) AS arrived, count(*) FILTER (b.qty IS NULL) AS departed,
    count(b.qty) AS closing, coalesce(sum(a.amount), 0) AS opening_amount,
    coalesce(sum(b.amount), 0) AS closing_amount
FROM at_start a
FULL JOIN at_end b ON a.month_start = b.month_start AND a.item_key = b.item_key
    AND a.branch_id IS NOT DISTINCT FROM b.branch_id
GROUP BY 1, 2
