-- uses: date_keys_as_text
SELECT id, left(date_open, 8) AS date_open, left(date_close, 8) AS date_close FROM date_keys_as_text
