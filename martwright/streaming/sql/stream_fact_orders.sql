-- uses: fact_orders
SELECT fact_orders.*, count(*) AS rows_seen
FROM fact_orders JOIN orders_raw ON fact_orders.order_id IS NOT DISTINCT FROM orders_raw.order_id
GROUP BY ALL
