-- Two texts are one edit apart if they agree before some position and after it. That is spelled
-- out because the built-in edit distance counts bytes, not characters.
-- uses: supplier_lookup_backlog, named_suppliers
WITH pairs AS (
    SELECT product_id, k.serial, sn, supplier_id,
        trim(lower(k.serial), ' ' || chr(9) || chr(160)) AS a,
        trim(lower(sn), ' ' || chr(9) || chr(160)) AS b
    FROM supplier_lookup_backlog k JOIN named_suppliers USING (product_id)
    WHERE least(length(a), length(b)) >= 8 AND abs(length(a) - length(b)) <= 1
)
SELECT product_id, serial, sn AS matched_sn, supplier_id, (a <> b)::INT AS distance
FROM pairs
WHERE list_bool_or(list_transform(
    range(greatest(length(a), length(b))),
    lambda i: left(a, i) = left(b, i)
        AND right(a, greatest(length(a), length(b)) - i - 1)
            = right(b, greatest(length(a), length(b)) - i - 1)
))
QUALIFY row_number() OVER (PARTITION BY product_id, serial ORDER BY distance, sn, supplier_id) = 1
