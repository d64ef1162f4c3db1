WITH versions (table_name, key_value, created_at, version) AS (
    SELECT 'users_raw', id, created_at, dense_rank() OVER (ORDER BY raw)
    FROM (SELECT * EXCLUDE (received_at) FROM users_raw) AS raw
    UNION ALL SELECT 'orders_raw', order_id, created_at, dense_rank() OVER (ORDER BY raw)
    FROM (SELECT * EXCLUDE (received_at) FROM orders_raw) AS raw
    UNION ALL SELECT 'order_items_raw', id, created_at, dense_rank() OVER (ORDER BY raw)
    FROM (SELECT * EXCLUDE (received_at) FROM order_items_raw) AS raw
    UNION ALL SELECT 'events_raw', id, created_at, dense_rank() OVER (ORDER BY raw)
    FROM (SELECT * EXCLUDE (received_at) FROM events_raw) AS raw
    UNION ALL SELECT 'inventory_items_raw', id, created_at, dense_rank() OVER (ORDER BY raw)
    FROM inventory_items_raw AS raw
    UNION ALL SELECT 'products_raw', id, NULL, dense_rank() OVER (ORDER BY raw)
    FROM products_raw AS raw
    UNION ALL SELECT 'distribution_centers_raw', id, NULL, dense_rank() OVER (ORDER BY raw)
    FROM distribution_centers_raw AS raw
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count,
       count(DISTINCT version) FILTER (age = 1) > 1 AS ambiguous
FROM (SELECT *, rank() OVER (PARTITION BY table_name, key_value ORDER BY created_at DESC) AS age FROM versions)
GROUP BY ALL
HAVING count(*) > 1
