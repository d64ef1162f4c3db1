-- uses: latest_items
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id,
       if(trim(status) <> '', lower(trim(status)), 'unknown') AS item_status, created_at AS created_at_utc,
       coalesce(sale_price, 0) AS sale_price, CAST(1 AS BIGINT) AS quantity, coalesce(sale_price, 0) AS line_revenue
FROM latest_items
WHERE order_id IN (SELECT order_id FROM orders_raw)
