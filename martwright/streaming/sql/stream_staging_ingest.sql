-- uses: split_records
SELECT delivery_date, file_name,
       count(*) FILTER (well_formed AND file_name IN (
           'users.csv', 'orders.csv', 'order_items.csv', 'products.csv', 'distribution_centers.csv',
           'inventory_items.csv', 'events.csv'
       )) AS staged_rows,
       count(*) - staged_rows AS quarantined_rows
FROM landing_records LEFT JOIN split_records USING (record_id)
GROUP BY delivery_date, file_name
