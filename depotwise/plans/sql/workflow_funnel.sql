-- uses: intake_lines, posted_lines
WITH received AS (
    SELECT item_key, min(ts) AS t0 FROM intake_lines GROUP BY ALL
), assessed AS (
    SELECT r.item_key, t0, min(ts) AS t1
    FROM received r LEFT JOIN posted_lines p ON p.item_key = r.item_key AND op = 'assess' AND ts > t0
    GROUP BY ALL
), approved AS (
    SELECT a.item_key, t0, t1, min(ts) AS t2
    FROM assessed a LEFT JOIN posted_lines p ON p.item_key = a.item_key AND op = 'approve' AND ts > t1
    GROUP BY ALL
)
SELECT date_trunc('month', t0)::DATE AS month_start, count(t0) AS received_items,
    count(t1) AS assessed_items, count(t2) AS approved_items,
    median(t1::DATE - t0::DATE) AS days_to_assess, median(t2::DATE - t1::DATE) AS days_to_approve
FROM approved
GROUP BY ALL
