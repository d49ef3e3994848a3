-- uses: latest_step_pairs
SELECT item_key, op, ts, sn, document FROM latest_step_pairs
