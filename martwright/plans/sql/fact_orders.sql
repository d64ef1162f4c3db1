-- uses: latest_orders
SELECT order_id, user_id, if(trim(status) <> '', lower(trim(status)), 'unknown') AS order_status,
       created_at AS created_at_utc, created_at::DATE AS order_date, coalesce(num_of_item, 0) AS num_of_item
FROM latest_orders
