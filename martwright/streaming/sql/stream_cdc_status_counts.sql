-- uses: cdc_merge_orders
SELECT order_date, order_status, count(*) AS order_count, sum(num_of_item)::BIGINT AS declared_items
FROM cdc_merge_orders
GROUP BY ALL
