-- uses: lookup_keys
SELECT count(*) AS key_count, (count(*) + 99) // 100 AS fewest_requests FROM lookup_keys
