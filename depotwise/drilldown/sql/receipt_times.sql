-- uses: intake_lines
SELECT item_key, max(ts) AS received FROM intake_lines GROUP BY item_key
