-- uses: fact_orders, fact_order_items
WITH lines AS (
    SELECT order_date, line_revenue::DECIMAL(28, 6) AS amount,
           CASE WHEN list_has_any([order_status, item_status], ['cancelled', 'canceled']) THEN 'cancelled'
                WHEN item_status = 'returned' THEN 'returned' ELSE 'net' END AS outcome
    FROM fact_order_items JOIN fact_orders USING (order_id)
    WHERE order_date IS NOT NULL
)
SELECT order_date, sum(amount)::DOUBLE AS gross_revenue,
       sum(if(outcome = 'cancelled', amount, 0))::DOUBLE AS cancelled_revenue,
       sum(if(outcome = 'returned', amount, 0))::DOUBLE AS returned_revenue,
       sum(if(outcome = 'net', amount, 0))::DOUBLE AS net_revenue
FROM lines
GROUP BY ALL
