-- uses: dim_branch, branch_key_decode, current_stock
SELECT b.id AS id_branch,
    CASE
        WHEN NOT EXISTS (FROM territory WHERE id4 = b.territory_id) THEN 'no_territory'
        WHEN c.id IS NULL THEN 'no_city'
        WHEN r.id IS NULL THEN 'no_region'
        ELSE 'other_division'
    END AS reason,
    coalesce((SELECT sum(amount) FROM current_stock WHERE branch_id = k.guid), 0) AS stock_amount
FROM branch b
JOIN branch_key_decode k ON k.id = b.id
LEFT JOIN city c ON c.id = b.city_id
LEFT JOIN geo_region r ON r.id = c.region_id
WHERE b.id NOT IN (SELECT id_branch FROM dim_branch)
