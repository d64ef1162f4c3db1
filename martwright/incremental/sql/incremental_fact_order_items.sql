-- uses: fact_order_items, latest_items, loads
WITH arrivals AS (
    SELECT id, greatest(item.received_at, min(orders_raw.received_at)) AS complete_at
    FROM latest_items AS item JOIN orders_raw USING (order_id)
    GROUP BY id, item.received_at
)
SELECT fact_order_items.*, load_no
FROM fact_order_items
JOIN arrivals ON order_item_id IS NOT DISTINCT FROM id
JOIN loads ON complete_at >= since AND complete_at < cutoff
