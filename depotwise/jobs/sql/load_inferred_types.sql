-- uses: csv_lines, sound_records, staged_csv_rejects
WITH names AS (
    SELECT DISTINCT feed, unnest(fields) AS column_name
    FROM csv_lines
    WHERE record_no = 0 AND object_id NOT IN (SELECT object_id FROM staged_csv_rejects)
), cells AS (
    SELECT feed, column_name, record_no, fields[list_position(header, column_name)] AS text
    FROM names LEFT JOIN sound_records USING (feed)
)
SELECT feed, coalesce(column_name, '') AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(*) FILTER (try_strptime(text, '%Y-%m-%d %H:%M:%S')::VARCHAR = text) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(record_no) AS loaded_rows, count(record_no) - count(text) AS null_values
FROM cells
GROUP BY feed, cells.column_name
