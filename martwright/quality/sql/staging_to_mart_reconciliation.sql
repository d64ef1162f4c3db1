-- uses: fact_orders
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY created_at DESC, order_id, user_id, product_id, inventory_item_id, status, sale_price
    ) AS version
    FROM order_items_raw
),
judged AS (
    SELECT coalesce(sale_price, 0)::DECIMAL(28, 6) AS price,
           CASE WHEN version > 1 THEN 'superseded'
                WHEN fact_orders.order_id IS NULL THEN 'orphan'
                WHEN order_date IS NULL THEN 'undated'
                WHEN order_status IN ('cancelled', 'canceled') THEN 'order_cancelled'
                WHEN lower(trim(status)) IN ('cancelled', 'canceled') THEN 'item_cancelled'
                WHEN lower(trim(status)) = 'returned' THEN 'item_returned'
                ELSE 'sold' END AS fate
    FROM numbered LEFT JOIN fact_orders USING (order_id)
)
SELECT fate, count(price) AS row_count, coalesce(sum(price), 0)::DOUBLE AS amount
FROM unnest(['superseded', 'orphan', 'undated', 'order_cancelled', 'item_cancelled', 'item_returned', 'sold'])
    AS fates (fate)
LEFT JOIN judged USING (fate)
GROUP BY fate
