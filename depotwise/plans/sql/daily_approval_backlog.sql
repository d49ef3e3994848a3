-- uses: posted_lines
WITH queue AS (
    SELECT assessed::DATE AS entry, min(ts)::DATE AS departure
    FROM (SELECT item_key, min(ts) AS assessed FROM posted_lines WHERE op = 'assess' GROUP BY ALL) a
    LEFT JOIN posted_lines p ON p.item_key = a.item_key AND op IN ('approve', 'close') AND ts >= assessed
    GROUP BY a.item_key, assessed
), calendar AS (
    SELECT unnest(range(DATE '2021-03-01', DATE '2023-03-01', INTERVAL 1 DAY))::DATE AS day
)
SELECT day, count(*) FILTER (entry = day) AS entered, count(*) FILTER (departure = day) AS departed,
    count(entry) FILTER (departure IS NULL OR departure > day) AS waiting,
    avg(day - entry) FILTER (departure IS NULL OR departure > day) AS mean_wait_days
FROM calendar LEFT JOIN queue ON entry <= day
GROUP BY day
