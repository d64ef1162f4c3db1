SELECT DISTINCT id AS order_item_id, order_id, placed.created_at AS order_created_at,
       item.created_at AS item_created_at,
       (epoch_us(item.created_at) - epoch_us(placed.created_at)) // 1000000 AS lag_seconds
FROM order_items_raw AS item JOIN orders_raw AS placed USING (order_id)
WHERE id IS NOT NULL AND item.created_at BETWEEN placed.created_at AND placed.created_at + INTERVAL 1 HOUR
