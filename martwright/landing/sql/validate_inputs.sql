WITH calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM landing_files
),
days AS (
    SELECT delivery_date, list(file_name) AS delivered FROM calendar LEFT JOIN landing_files USING (delivery_date)
    GROUP BY ALL
),
gaps AS (
    SELECT delivery_date, [
        name FOR name IN ['users.csv', 'orders.csv', 'order_items.csv', 'products.csv', 'distribution_centers.csv',
                          'inventory_items.csv', 'events.csv']
        IF NOT list_contains(delivered, name)
    ] AS missing
    FROM days
)
SELECT delivery_date, (7 - len(missing))::INT AS present_count,
       coalesce(array_to_string(missing, ', '), '') AS missing_files, len(missing) = 0 AS ok
FROM gaps
