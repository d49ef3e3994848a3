-- uses: receipt_times, latest_step_pairs
SELECT item_key, received, a.document AS doc_op, a.ts AS assessed, a.sn AS sn_op,
    b.document AS doc_sog, b.ts AS approved, b.sn AS sn_sog
FROM receipt_times
LEFT JOIN (FROM latest_step_pairs WHERE op = 'assess') a USING (item_key)
LEFT JOIN (FROM latest_step_pairs WHERE op = 'approve') b USING (item_key)
