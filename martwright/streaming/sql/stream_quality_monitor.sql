SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (id IS NULL OR order_id IS NULL) AS missing_key_rows,
       count(*) FILTER (sale_price IS NULL OR sale_price <= 0) AS bad_price_rows,
       count(*) FILTER ((product_id IN (SELECT id FROM products_raw)) IS NOT TRUE) AS unknown_product_rows,
       count(*) FILTER (created_at IS NULL) AS undated_rows,
       count(*) FILTER (received_at > created_at + INTERVAL 24 HOURS) AS late_rows
FROM order_items_raw
GROUP BY hour_start
