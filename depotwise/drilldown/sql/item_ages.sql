-- uses: item_status
SELECT *, (DATE '2023-03-01' - coalesce(approved, assessed, received)::DATE)::INT AS age_days
FROM item_status
