-- uses: sold_lines, fact_events
WITH sold AS (
    SELECT order_id, user_id, created_at_utc AS ordered_at, sum(line_revenue::DECIMAL(28, 6))::DOUBLE AS revenue
    FROM sold_lines
    GROUP BY ALL
)
SELECT order_id, revenue, event_id, created_at_utc AS touched_at, traffic_source
FROM sold
LEFT JOIN (FROM fact_events WHERE event_type <> 'purchase') AS touch
    ON touch.user_id = sold.user_id AND created_at_utc BETWEEN ordered_at - INTERVAL 7 DAYS AND ordered_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at_utc DESC, event_id DESC) = 1
