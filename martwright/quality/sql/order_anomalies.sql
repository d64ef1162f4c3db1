-- uses: fact_orders, fact_order_items
SELECT order_id, num_of_item, count(quantity) AS item_count, order_date IS NULL AS no_date, item_count = 0 AS no_items,
       item_count <> num_of_item AS count_mismatch,
       count(*) FILTER (item.user_id <> placed.user_id) > 0 AS user_mismatch
FROM fact_orders AS placed LEFT JOIN fact_order_items AS item USING (order_id)
GROUP BY order_id, num_of_item, order_date
HAVING no_date OR no_items OR count_mismatch OR user_mismatch
