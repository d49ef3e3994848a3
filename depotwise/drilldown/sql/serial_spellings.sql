SELECT DISTINCT sn, lower(sn) AS serial FROM defect_line WHERE sn IS NOT NULL
