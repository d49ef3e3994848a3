SELECT * FROM defect_doc
