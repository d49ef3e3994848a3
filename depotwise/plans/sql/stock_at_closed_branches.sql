-- uses: branch_key_decode, current_holdings
SELECT id AS id_branch, name AS branch_name, date_close,
    (DATE '2023-03-01' - date_close)::INT AS days_closed, count(*) AS holdings, sum(amount) AS amount
FROM branch JOIN branch_key_decode USING (id) JOIN current_holdings ON branch_id = guid
WHERE date_close <= DATE '2023-03-01'
GROUP BY id, name, date_close
