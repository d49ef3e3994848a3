-- uses: csv_records
SELECT * FROM product
UNION ALL
SELECT fields[1], fields[2], fields[3]
FROM csv_records
WHERE feed = 'product'
QUALIFY bool_and(len(fields) IS NOT DISTINCT FROM 3) OVER (PARTITION BY object_id)
