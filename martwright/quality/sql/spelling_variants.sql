-- uses: dim_users, dim_products, fact_orders, fact_order_items
WITH labels (table_name, column_name, spelling) AS (
    SELECT 'dim_users', 'gender', gender FROM dim_users
    UNION ALL SELECT 'dim_users', 'country', country FROM dim_users
    UNION ALL SELECT 'dim_users', 'traffic_source', traffic_source FROM dim_users
    UNION ALL SELECT 'dim_products', 'category', category FROM dim_products
    UNION ALL SELECT 'dim_products', 'brand', brand FROM dim_products
    UNION ALL SELECT 'dim_products', 'department', department FROM dim_products
    UNION ALL SELECT 'fact_orders', 'order_status', order_status FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'item_status', item_status FROM fact_order_items
),
counted AS (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
SELECT *, first_value(spelling) OVER alike AS usual_spelling, first_value(row_count) OVER alike AS usual_row_count
FROM counted
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(regexp_replace(spelling, '[\t\n\r\p{Zs}]', '', 'g'))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
