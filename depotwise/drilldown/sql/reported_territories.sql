SELECT * FROM territory WHERE id2 IN (790, 798, 993) OR id2 BETWEEN 871 AND 878
