WITH views AS (
    SELECT DISTINCT id, product_id, created_at FROM events_raw
    WHERE lower(trim(event_type)) = 'product' AND id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
),
placed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, product_id
    FROM views
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS rank_no,
       product_id, count(*) AS view_count
FROM placed
GROUP BY window_start, product_id
QUALIFY rank_no <= 10
