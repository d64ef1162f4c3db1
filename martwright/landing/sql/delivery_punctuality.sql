WITH calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM landing_files
),
due AS (
    SELECT delivery_date, delivery_date + INTERVAL 3 HOUR AS deadline,
           unnest(['users.csv', 'orders.csv', 'order_items.csv', 'products.csv', 'distribution_centers.csv',
                   'inventory_items.csv', 'events.csv']) AS file_name
    FROM calendar
)
SELECT delivery_date, file_name, count(DISTINCT file_id) AS times_sent, count(record_id) AS record_count,
       min(landed_at) AS first_landed_at,
       if(first_landed_at > deadline, ceil(epoch(first_landed_at - deadline) / 60), NULL)::BIGINT AS minutes_late,
       CASE WHEN times_sent = 0 THEN 'missing' WHEN minutes_late > 0 THEN 'late' ELSE 'on_time' END AS status
FROM due
LEFT JOIN landing_files USING (delivery_date, file_name)
LEFT JOIN landing_records USING (file_id)
GROUP BY delivery_date, file_name, deadline
