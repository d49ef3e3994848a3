-- The header (record_no 0) and the records of each landed CSV file. Broken quoting gives no fields.
WITH files AS (
    SELECT DISTINCT object_id, feed, landed_at, list_filter(
        list_transform(
            regexp_extract_all(body, replace('F(?:;F)*', 'F', '(?:"(?:[^"]|"")*(?:"|$))?[^;\n]*')),
            lambda line: regexp_replace(line, '\r$', '')
        ),
        lambda line: line <> ''
    ) AS lines
    FROM landed_object
    WHERE feed IN ('stock', 'defect_doc', 'product')
), numbered AS (
    SELECT object_id, feed, landed_at, unnest(lines) || ';' AS line,
        generate_subscripts(lines, 1) - 1 AS record_no
    FROM files
)
SELECT object_id, feed, landed_at, record_no::INT AS record_no,
    CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^;"]*);)+') THEN list_transform(
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^;"]*);', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS fields
FROM numbered
