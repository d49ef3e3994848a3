WITH gaps AS (
    SELECT *, landed_at - lag(landed_at) OVER (ORDER BY landed_at, object_id) AS gap
    FROM (SELECT DISTINCT object_id, landed_at, status FROM landed_object WHERE feed = 'supplier')
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS) OVER (ORDER BY landed_at, object_id) AS burst
    FROM gaps
)
SELECT min(landed_at) AS first_call, max(landed_at) AS last_call, count(*) AS calls,
    count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS http_errors,
    count(*) FILTER (status = 429) AS throttled, count(*) FILTER (gap < INTERVAL 6 SECONDS) AS too_soon
FROM bursts
GROUP BY burst
