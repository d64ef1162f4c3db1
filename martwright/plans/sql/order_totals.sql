-- uses: fact_orders, fact_order_items
WITH lines AS (
    SELECT order_id, placed.user_id, order_date, order_status, line_revenue::DECIMAL(28, 6) AS amount,
           NOT list_has_any([order_status, item_status], ['cancelled', 'canceled'])
               AND item_status <> 'returned' AS sold
    FROM fact_orders AS placed LEFT JOIN fact_order_items USING (order_id)
)
SELECT order_id, user_id, order_date, order_status,
       count(amount) AS item_count, coalesce(sum(amount), 0)::DOUBLE AS gross_value,
       count(amount) FILTER (sold) AS units_sold, coalesce(sum(amount) FILTER (sold), 0)::DOUBLE AS net_value
FROM lines
GROUP BY ALL
