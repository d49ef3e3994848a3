-- uses: all_divisions
WITH findings AS (
    SELECT id_branch, unnest([
        ('id_branch', 'duplicate_key', count(*) OVER (PARTITION BY id_branch) > 1),
        ('date_open', 'bad_date', date_open_id IS NOT NULL AND date_open IS NULL),
        ('date_close', 'bad_date', date_close_id IS NOT NULL AND date_close IS NULL),
        ('source_id', 'bad_guid', octet_length(b.source_id) <> 16),
        ('city_source_id', 'bad_guid', octet_length(c.source_id) <> 16),
        ('branch_name', 'too_long', length(branch_name) > 50),
        ('rrs_lvl_2_name', 'too_long', length(rrs_lvl_2_name) > 50),
        ('city_name', 'too_long', length(city_name) > 50),
        ('region_name', 'too_long', length(region_name) > 50),
        ('format', 'too_long', length(d.format) > 50),
        ('rrs_lvl_1_name', 'too_long', length(rrs_lvl_1_name) > 35),
        ('branch_type', 'too_long', length(branch_type) > 35),
        ('division_name', 'too_long', length(division_name) > 25),
        ('code_division', 'too_long', length(code_division) > 7),
        ('rrs_lvl_1_code', 'too_long', length(rrs_lvl_1_code) > 7),
        ('rrs_lvl_2_code', 'too_long', length(rrs_lvl_2_code) > 7)
    ]) AS finding
    FROM all_divisions d JOIN branch b ON b.id = id_branch JOIN city c ON c.id = fk_city
)
SELECT DISTINCT id_branch, finding[1] AS column_name, finding[2] AS rule
FROM findings
WHERE finding[3]
