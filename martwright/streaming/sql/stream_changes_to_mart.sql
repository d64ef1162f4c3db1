-- uses: cdc_merge_orders, latest_items, dim_products
WITH items AS (
    SELECT order_id, product_id, order_date, order_status, coalesce(sale_price, 0)::DECIMAL(28, 6) AS amount,
           coalesce(lower(trim(status)), '') AS item_status, count(*) OVER () AS stored_items
    FROM latest_items JOIN cdc_merge_orders USING (order_id)
),
sold AS (
    SELECT *, count(DISTINCT order_id) OVER one_day AS daily_order_volume,
           (sum(amount) OVER one_day)::DOUBLE AS daily_revenue
    FROM items LEFT JOIN dim_products USING (product_id)
    WHERE order_date IS NOT NULL
      AND NOT list_has_any([order_status, item_status], ['cancelled', 'canceled'])
      AND item_status <> 'returned'
    WINDOW one_day AS (PARTITION BY order_date)
)
SELECT order_date, category, count(DISTINCT order_id) AS category_order_volume, count(*) AS units_sold,
       sum(amount)::DOUBLE AS category_revenue, daily_order_volume, daily_revenue, stored_items
FROM sold
GROUP BY ALL
