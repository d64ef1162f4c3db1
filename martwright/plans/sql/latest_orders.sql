-- The current raw row of every order.
SELECT * FROM orders_raw
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY created_at DESC, user_id, status, num_of_item, received_at
) = 1
