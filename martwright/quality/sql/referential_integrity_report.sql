-- uses: dim_users, dim_products, dim_distribution_centers, fact_orders, fact_order_items
WITH links (link, child_table, child_column) AS (
    VALUES (1, 'fact_orders', 'user_id'), (2, 'fact_order_items', 'user_id'), (3, 'fact_order_items', 'order_id'),
           (4, 'fact_order_items', 'product_id'), (5, 'dim_products', 'distribution_center_id')
),
children (link, key, found) AS (
    SELECT 1, user_id, user_id IN (SELECT user_id FROM dim_users) FROM fact_orders
    UNION ALL SELECT 2, user_id, user_id IN (SELECT user_id FROM dim_users) FROM fact_order_items
    UNION ALL SELECT 3, order_id, order_id IN (SELECT order_id FROM fact_orders) FROM fact_order_items
    UNION ALL SELECT 4, product_id, product_id IN (SELECT product_id FROM dim_products) FROM fact_order_items
    UNION ALL SELECT 5, distribution_center_id,
                     distribution_center_id IN (SELECT distribution_center_id FROM dim_distribution_centers)
              FROM dim_products
)
SELECT child_table, child_column, count(children.link) AS child_rows, child_rows - count(key) AS null_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links LEFT JOIN children USING (link)
GROUP BY child_table, child_column
