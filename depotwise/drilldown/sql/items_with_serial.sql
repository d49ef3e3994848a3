SELECT DISTINCT item_key, sn FROM defect_line WHERE item_key IS NOT NULL AND sn IS NOT NULL
