-- uses: latest_users, latest_products, latest_centers, latest_orders, latest_items
WITH audited (table_name, names) AS (
    VALUES ('dim_users', ['first_name', 'last_name', 'email', 'gender', 'city', 'state', 'country', 'traffic_source']),
           ('dim_products', ['product_name', 'category', 'brand', 'department', 'retail_price', 'cost']),
           ('dim_distribution_centers', ['center_name']),
           ('fact_orders', ['order_status', 'num_of_item']),
           ('fact_order_items', ['item_status', 'sale_price'])
),
chosen (table_name, raw) AS (
    SELECT 'dim_users', [first_name, last_name, email, gender, city, state, country, traffic_source] FROM latest_users
    UNION ALL SELECT 'dim_products', [name, category, brand, department, retail_price::TEXT, cost::TEXT]
              FROM latest_products
    UNION ALL SELECT 'dim_distribution_centers', [name] FROM latest_centers
    UNION ALL SELECT 'fact_orders', [status, num_of_item::TEXT] FROM latest_orders
    UNION ALL SELECT 'fact_order_items', [status, sale_price::TEXT]
              FROM latest_items SEMI JOIN orders_raw USING (order_id)
),
cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(raw) AS value, raw IS NOT NULL AS is_cell
    FROM audited LEFT JOIN chosen USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (trim(value) = '') AS blank_count,
       count(*) FILTER (
           trim(value) <> ''
           AND value <> if(column_name IN ('email', 'order_status', 'item_status'), lower(trim(value)), trim(value))
       ) AS cleaned_count
FROM cells
GROUP BY table_name, column_name
