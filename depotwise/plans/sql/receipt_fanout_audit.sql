-- uses: current_holdings
WITH factors AS (
    SELECT branch_id, coalesce(amount, 0) AS amount, count(*) AS factor
    FROM current_holdings h
    LEFT JOIN receipt_line USING (item_key)
    LEFT JOIN (FROM receipt_doc WHERE op = 'intake') USING (doc_id)
    GROUP BY branch_id, item_key, h.amount
)
SELECT branch_id, count(*) AS holdings, count(*) FILTER (factor > 1) AS inflated,
    max(factor) AS max_factor, sum(amount) AS true_amount, sum(amount * factor) AS joined_amount
FROM factors
GROUP BY branch_id
