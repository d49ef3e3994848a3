-- uses: csv_records
SELECT object_id, record_no, fields[list_position(header, 'posted')] AS text,
    CASE WHEN regexp_full_match(text, '-?\d+(\.0+)?') THEN try_cast(text AS INT) END AS posted
FROM csv_records
WHERE feed = 'defect_doc'
