-- The distinct supplier calls with a 2xx status and an array of objects as their body.
WITH parsed AS (
    SELECT DISTINCT object_id, landed_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM landed_object
    WHERE feed = 'supplier' AND status BETWEEN 200 AND 299
)
SELECT object_id, landed_at, json_extract(body, '$[*]') AS elements
FROM parsed
WHERE json_type(body) = 'ARRAY'
    AND len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
