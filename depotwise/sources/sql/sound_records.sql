-- The records of the landed CSV files that have no bad one.
-- uses: csv_records, staged_csv_rejects
SELECT * FROM csv_records WHERE object_id NOT IN (SELECT object_id FROM staged_csv_rejects)
