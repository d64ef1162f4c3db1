-- uses: fact_orders
SELECT *, NULL::BIGINT AS last_change_id FROM fact_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, user_id, if(trim(status) <> '', lower(trim(status)), 'unknown'), created_at, created_at::DATE,
       coalesce(num_of_item, 0), change_id
FROM (SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, change_id DESC)
WHERE op <> 'delete'
