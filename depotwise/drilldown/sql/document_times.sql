SELECT doc_id, ts, strftime(ts, '%d.%m.%Y %H:%M:%S') AS shown FROM defect_doc
