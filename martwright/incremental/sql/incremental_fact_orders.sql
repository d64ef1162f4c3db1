-- uses: fact_orders, latest_orders, loads
SELECT fact_orders.*, load_no
FROM fact_orders
JOIN latest_orders ON fact_orders.order_id IS NOT DISTINCT FROM latest_orders.order_id
JOIN loads ON received_at >= since AND received_at < cutoff
