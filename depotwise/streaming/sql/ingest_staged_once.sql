-- uses: sound_records
SELECT object_id,
    try_cast(fields[list_position(header, 'period')] AS TIMESTAMP) AS period,
    fields[list_position(header, 'branch_id')] AS branch_id,
    fields[list_position(header, 'status_id')] AS status_id,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'item_key')] AS item_key,
    fields[list_position(header, 'warehouse_id')] AS warehouse_id,
    try_cast(fields[list_position(header, 'amount')] AS DECIMAL(18, 2)) AS amount,
    try_cast(fields[list_position(header, 'qty')] AS DECIMAL(18, 3)) AS qty
FROM sound_records
WHERE feed = 'stock'
