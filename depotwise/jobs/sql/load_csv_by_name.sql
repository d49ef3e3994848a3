-- uses: landed_documents
SELECT * EXCLUDE (landed_at, record_no) FROM landed_documents
