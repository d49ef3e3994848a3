-- uses: all_divisions
SELECT * FROM all_divisions WHERE fk_division IN (790, 798, 993) OR fk_division BETWEEN 871 AND 878
