SELECT 'branch' AS kind, id, try_cast(hex(source_id) AS UUID)::VARCHAR AS guid FROM branch
UNION ALL
SELECT 'city', id, try_cast(hex(source_id) AS UUID)::VARCHAR FROM city
