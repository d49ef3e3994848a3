-- uses: all_divisions
SELECT * REPLACE (
        try_cast(id_branch AS INT) AS id_branch, try_cast(fk_division AS INT) AS fk_division,
        try_cast(fk_rrs_lvl_1 AS INT) AS fk_rrs_lvl_1, try_cast(fk_rrs_lvl_2 AS INT) AS fk_rrs_lvl_2,
        try_cast(fk_city AS INT) AS fk_city, try_cast(fk_region AS INT) AS fk_region
    ),
    len(list_filter([
        count(*) OVER (PARTITION BY id_branch) > 1,
        length(branch_name) > 50, length(rrs_lvl_2_name) > 50, length(city_name) > 50,
        length(region_name) > 50, length(format) > 50, length(rrs_lvl_1_name) > 35,
        length(branch_type) > 35, length(division_name) > 25, length(code_division) > 7,
        length(rrs_lvl_1_code) > 7, length(rrs_lvl_2_code) > 7
    ] || [
        id NOT BETWEEN -2147483648 AND 2147483647
        FOR id IN [id_branch, fk_division, fk_rrs_lvl_1, fk_rrs_lvl_2, fk_city, fk_region]
    ], lambda broken: broken))::INT AS violations
FROM all_divisions
