-- uses: sound_records
SELECT object_id, landed_at, record_no, fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'name')] AS name, fields[list_position(header, 'code')] AS code
FROM sound_records
WHERE feed = 'product'
