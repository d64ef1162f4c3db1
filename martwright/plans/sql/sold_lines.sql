-- The items that count as revenue, with their order's date, time and user.
-- uses: fact_orders, fact_order_items
SELECT order_item_id, order_id, order_date, placed.user_id, placed.created_at_utc, product_id, line_revenue
FROM fact_order_items JOIN fact_orders AS placed USING (order_id)
WHERE order_date IS NOT NULL
  AND NOT list_has_any([order_status, item_status], ['cancelled', 'canceled'])
  AND item_status <> 'returned'
