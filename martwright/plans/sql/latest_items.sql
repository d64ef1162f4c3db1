-- The current raw row of every ordered unit, whether or not its order exists.
SELECT * FROM order_items_raw
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at DESC, order_id, user_id, product_id, inventory_item_id, status, sale_price, received_at
) = 1
