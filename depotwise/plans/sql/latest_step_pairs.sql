-- Every pair of line and header at an item's latest time of a step, posted or not.
-- uses: item_status
SELECT item_key, op, ts, doc_id, posted, sn,
    format('Работа с браком {} от {}', coalesce(number, ''), strftime(ts, '%d.%m.%Y %H:%M:%S'))
        AS document
FROM defect_line JOIN defect_doc USING (doc_id) JOIN item_status USING (item_key)
WHERE ts = CASE op WHEN 'assess' THEN assessed WHEN 'approve' THEN approved END
