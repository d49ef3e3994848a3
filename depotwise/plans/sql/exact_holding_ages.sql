-- uses: current_holdings, days_since_receipt
SELECT branch_id, list(days ORDER BY days) AS ages
FROM current_holdings JOIN days_since_receipt USING (item_key)
GROUP BY branch_id
