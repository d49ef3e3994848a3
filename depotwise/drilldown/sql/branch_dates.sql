-- uses: branch_key_decode
SELECT id, date_open, date_close FROM branch_key_decode
