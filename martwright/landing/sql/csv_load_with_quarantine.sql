-- uses: split_records, delivered_values
WITH typed AS (
    SELECT record_id,
           bool_or(CASE WHEN column_name IN ('id', 'order_id', 'user_id', 'product_id', 'inventory_item_id')
                            THEN as_bigint IS NULL
                        WHEN column_name = 'created_at' THEN as_time IS NULL
                        WHEN column_name = 'sale_price' THEN as_double IS NULL END) AS has_bad_value,
           max(as_bigint) FILTER (column_name = 'id') AS id,
           max(as_bigint) FILTER (column_name = 'order_id') AS order_id,
           max(as_bigint) FILTER (column_name = 'user_id') AS user_id,
           max(as_bigint) FILTER (column_name = 'product_id') AS product_id,
           max(as_bigint) FILTER (column_name = 'inventory_item_id') AS inventory_item_id,
           max(value) FILTER (column_name = 'status') AS status,
           max(as_time) FILTER (column_name = 'created_at') AS created_at,
           max(as_double) FILTER (column_name = 'sale_price') AS sale_price
    FROM delivered_values
    WHERE first_of_name
    GROUP BY record_id
),
judged AS (
    SELECT record_id, file_id,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN has_bad_value THEN 'bad_value' END AS reject_reason
    FROM split_records LEFT JOIN typed USING (record_id)
    WHERE file_name = 'order_items.csv'
)
SELECT judged.*, typed.* EXCLUDE (record_id, has_bad_value)
FROM judged LEFT JOIN (FROM typed WHERE has_bad_value IS NOT TRUE) AS typed ON judged.record_id = typed.record_id
