-- uses: fact_orders, fact_order_items, dim_products
WITH lines AS (
    SELECT department, category, item_status,
           list_has_any([order_status, item_status], ['cancelled', 'canceled']) AS cancelled
    FROM fact_order_items JOIN fact_orders USING (order_id) LEFT JOIN dim_products USING (product_id)
)
SELECT department, category, count(*) AS ordered_units, count(*) FILTER (cancelled) AS cancelled_units,
       count(*) FILTER (NOT cancelled AND item_status = 'returned') AS returned_units,
       cancelled_units / ordered_units AS cancel_rate,
       returned_units / nullif(ordered_units - cancelled_units, 0) AS return_rate
FROM lines
GROUP BY department, category
