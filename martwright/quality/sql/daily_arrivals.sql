-- What each source received on every day between its first and its last.
WITH arrivals AS (
    SELECT 'users_raw' AS table_name, created_at, received_at FROM users_raw
    UNION ALL SELECT 'orders_raw', created_at, received_at FROM orders_raw
    UNION ALL SELECT 'order_items_raw', created_at, received_at FROM order_items_raw
    UNION ALL SELECT 'events_raw', created_at, received_at FROM events_raw
),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE AS load_date
    FROM arrivals
    GROUP BY table_name
)
SELECT calendar.table_name, load_date, count(received_at) AS received,
       count(*) FILTER (received_at > created_at + INTERVAL 24 HOURS) AS late, max(created_at) AS newest
FROM calendar LEFT JOIN arrivals ON calendar.table_name = arrivals.table_name AND load_date = received_at::DATE
GROUP BY ALL
