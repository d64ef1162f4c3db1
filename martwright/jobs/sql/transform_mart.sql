-- uses: dim_users, dim_products, dim_distribution_centers, fact_orders, fact_order_items
-- uses: daily_commerce_metrics, daily_summary_metrics, daily_top_category
SELECT 'dim_users' AS object_name, 'table' AS object_type, count(*) AS row_count FROM dim_users
UNION ALL SELECT 'dim_products', 'table', count(*) FROM dim_products
UNION ALL SELECT 'dim_distribution_centers', 'table', count(*) FROM dim_distribution_centers
UNION ALL SELECT 'fact_orders', 'table', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'table', count(*) FROM fact_order_items
UNION ALL SELECT 'daily_commerce_metrics', 'view', count(*) FROM daily_commerce_metrics
UNION ALL SELECT 'daily_summary_metrics', 'view', count(*) FROM daily_summary_metrics
UNION ALL SELECT 'daily_top_category', 'view', count(*) FROM daily_top_category
