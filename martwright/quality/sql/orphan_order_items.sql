-- uses: latest_items
SELECT id AS order_item_id, order_id, product_id, coalesce(sale_price, 0) AS line_revenue,
       if(order_id IS NULL, 'null_order_id', 'unknown_order') AS reason
FROM latest_items ANTI JOIN orders_raw USING (order_id)
