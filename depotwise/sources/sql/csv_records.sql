-- The records of each landed CSV file, beside its header.
-- uses: csv_lines
SELECT r.*, h.fields AS header
FROM csv_lines r JOIN csv_lines h USING (object_id)
WHERE r.record_no > 0 AND h.record_no = 0
