-- uses: fact_orders, fact_order_items, daily_commerce_metrics, daily_summary_metrics
WITH counts (check_name, observed) AS (
    SELECT 'fact_orders_not_empty', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items_not_empty', count(*) FROM fact_order_items
    UNION ALL SELECT 'daily_metrics_not_empty', count(*) FROM daily_commerce_metrics
    UNION ALL SELECT 'daily_summary_not_empty', count(*) FROM daily_summary_metrics
    UNION ALL SELECT 'order_date_not_null', count(*) - count(order_date) FROM fact_orders
    UNION ALL SELECT 'fact_items_orphaned', count(*) FROM fact_order_items ANTI JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'fact_orders_pk_unique', count(*)
              FROM (FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 2)
)
SELECT *, (observed > 0) = check_name.ends_with('not_empty') AS ok FROM counts
