SELECT id,
    CASE WHEN date_open_id >= 10000000
        THEN try_strptime(left(date_open_id::VARCHAR, 8), '%Y%m%d')::DATE END AS date_open,
    CASE WHEN date_close_id >= 10000000
        THEN try_strptime(left(date_close_id::VARCHAR, 8), '%Y%m%d')::DATE END AS date_close,
    (date_open_id IS NOT NULL AND date_open IS NULL)
        OR (date_close_id IS NOT NULL AND date_close IS NULL) AS bad_date,
    try_cast(hex(source_id) AS UUID)::VARCHAR AS guid,
    regexp_replace(guid, '^(..)(..)(..)(..)-(..)(..)-(..)(..)', '\4\3\2\1-\6\5-\8\7') AS guid_mixed
FROM branch
