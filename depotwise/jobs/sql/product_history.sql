-- uses: sound_records
WITH sightings AS (
    SELECT fields[list_position(header, 'product_id')] AS product_id, landed_at,
        fields[list_position(header, 'name')] AS name, fields[list_position(header, 'code')] AS code
    FROM sound_records
    WHERE feed = 'product' AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, landed_at ORDER BY object_id DESC, record_no DESC
    ) = 1
), changes AS (
    FROM sightings
    WINDOW in_order AS (PARTITION BY product_id ORDER BY landed_at)
    QUALIFY row_number() OVER in_order = 1
        OR name IS DISTINCT FROM lag(name) OVER in_order
        OR code IS DISTINCT FROM lag(code) OVER in_order
)
SELECT product_id, (row_number() OVER in_order)::INT AS version, name, code,
    landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY landed_at)
