-- uses: steps_side_by_side
SELECT item_key, sn_op, sn_sog, lower(coalesce(sn_op, sn_sog)) AS serialnumber
FROM steps_side_by_side
