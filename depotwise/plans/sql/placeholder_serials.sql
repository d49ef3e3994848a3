-- uses: lookup_keys
SELECT serial, count(*) AS products
FROM lookup_keys
GROUP BY serial
HAVING count(*) >= 3
