SELECT b.id, id2, id3, id4, city_id, region_id
FROM branch b
JOIN territory ON id4 = territory_id
JOIN city c ON c.id = city_id
JOIN geo_region r ON r.id = region_id
