-- uses: landed_documents
WITH winners AS (
    SELECT doc_id, number, op, ts, posted, object_id
    FROM landed_documents
    WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc_id ORDER BY landed_at DESC, object_id DESC, record_no DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT DISTINCT doc_id, number, op, ts, posted, NULL FROM defect_doc ANTI JOIN winners USING (doc_id)
