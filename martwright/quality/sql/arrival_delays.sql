WITH arrivals AS (
    SELECT 'users_raw' AS table_name, created_at, received_at FROM users_raw
    UNION ALL SELECT 'orders_raw', created_at, received_at FROM orders_raw
    UNION ALL SELECT 'order_items_raw', created_at, received_at FROM order_items_raw
    UNION ALL SELECT 'events_raw', created_at, received_at FROM events_raw
),
waits AS (SELECT *, unnest([0, 1, 6, 24, 72, 168, 720, 2160]) AS wait_hours FROM arrivals WHERE created_at IS NOT NULL)
SELECT table_name, wait_hours, count(*) FILTER (received_at <= created_at + to_hours(wait_hours)) AS arrived_rows,
       count(*) - arrived_rows AS pending_rows, arrived_rows / count(*) AS completeness
FROM waits
GROUP BY table_name, wait_hours
