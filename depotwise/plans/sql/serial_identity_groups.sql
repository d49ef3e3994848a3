WITH RECURSIVE serials AS (
    SELECT DISTINCT item_key, trim(lower(sn), ' ' || chr(9) || chr(160)) AS serial
    FROM defect_line
    WHERE item_key <> '00000000-0000-0000-0000-000000000000'
), links AS (
    SELECT DISTINCT a.item_key AS one, b.item_key AS other
    FROM serials a JOIN serials b USING (serial)
    WHERE length(serial) >= 8
), reached AS (
    SELECT DISTINCT item_key, item_key AS member FROM serials
    UNION
    SELECT item_key, other FROM reached JOIN links ON one = member
)
SELECT item_key, min(member) AS case_key, count(*) AS case_size FROM reached GROUP BY item_key
