-- The metrics are rebuilt for every load.
-- uses: dim_products, loads
WITH placed AS (
    SELECT load_no, order_id, created_at::DATE AS order_date, coalesce(lower(trim(status)), '') AS order_status
    FROM orders_raw JOIN loads ON received_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY load_no, order_id ORDER BY created_at DESC, user_id, status) = 1
),
items AS (
    SELECT load_no, order_id, product_id, coalesce(sale_price, 0)::DECIMAL(28, 6) AS amount,
           coalesce(lower(trim(status)), '') AS item_status
    FROM order_items_raw JOIN loads ON received_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY load_no, id
        ORDER BY created_at DESC, order_id, user_id, product_id, inventory_item_id, status, sale_price
    ) = 1
),
sold AS (
    SELECT *, count(DISTINCT order_id) OVER one_day AS daily_order_volume,
           (sum(amount) OVER one_day)::DOUBLE AS daily_revenue
    FROM items JOIN placed USING (load_no, order_id) LEFT JOIN dim_products USING (product_id)
    WHERE order_date IS NOT NULL
      AND NOT list_has_any([order_status, item_status], ['cancelled', 'canceled'])
      AND item_status <> 'returned'
    WINDOW one_day AS (PARTITION BY load_no, order_date)
)
SELECT load_no, order_date, category, count(DISTINCT order_id) AS category_order_volume, count(*) AS units_sold,
       sum(amount)::DOUBLE AS category_revenue, daily_order_volume, daily_revenue
FROM sold
GROUP BY ALL
