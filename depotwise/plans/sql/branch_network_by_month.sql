-- uses: branch_key_decode
WITH calendar AS (
    SELECT id AS region_id, name AS region_name,
        unnest(range(DATE '2021-03-01', DATE '2023-03-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM geo_region
), usable AS (
    SELECT region_id, date_open, date_close, sales_area
    FROM branch JOIN branch_key_decode USING (id) JOIN city ON city.id = city_id
    WHERE date_open IS NOT NULL AND NOT bad_date AND (date_close IS NULL OR date_close >= date_open)
), paired AS (
    SELECT *, date_open <= last_day(month_start)
        AND (date_close IS NULL OR date_close > last_day(month_start)) AS is_open
    FROM calendar LEFT JOIN usable USING (region_id)
)
SELECT region_id, month_start, region_name,
    count(*) FILTER (date_trunc('month', date_open) = month_start) AS opened,
    count(*) FILTER (date_trunc('month', date_close) = month_start) AS closed,
    count(*) FILTER (is_open) AS open_at_end,
    coalesce(sum(sales_area) FILTER (is_open AND isfinite(sales_area)), 0) AS sales_area
FROM paired
GROUP BY region_id, month_start, region_name
