-- The branch dimension without its division filter.
-- uses: branch_key_decode
SELECT b.id AS id_branch, b.name AS branch_name, id2 AS fk_division, name2 AS division_name,
    id3 AS fk_rrs_lvl_1, name3 AS rrs_lvl_1_name, id4 AS fk_rrs_lvl_2, name4 AS rrs_lvl_2_name,
    k.date_open, k.date_close, b.type AS branch_type, c.id AS fk_city, c.name AS city_name,
    r.id AS fk_region, r.name AS region_name,
    if(date_close_id IS NULL, 'Действующий', 'Закрытый') AS is_open,
    total_area, sales_area, rental_rate, b.code AS code_branch, k.guid AS source_id,
    try_cast(hex(c.source_id) AS UUID)::VARCHAR AS city_source_id,
    code2 AS code_division, code3 AS rrs_lvl_1_code, code4 AS rrs_lvl_2_code, b.format
FROM branch b
JOIN branch_key_decode k ON k.id = b.id
JOIN territory ON id4 = b.territory_id
JOIN city c ON c.id = b.city_id
JOIN geo_region r ON r.id = c.region_id
