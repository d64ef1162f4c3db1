-- Every cell of the staging tables as text, and one row without a cell for each column.
WITH cells AS (
    SELECT 'users_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'orders_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'order_items_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'products_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'distribution_centers_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM distribution_centers_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'inventory_items_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_items_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'events_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, cells.table_name IS NOT NULL AS is_cell, value
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name LIKE '%\_raw' ESCAPE '\'
