SELECT doc_id, format(
    'Работа с браком {} от {}', coalesce(number, ''), coalesce(strftime(ts, '%d.%m.%Y %H:%M:%S'), '')
) AS document
FROM defect_doc
