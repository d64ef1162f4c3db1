-- uses: session_steps, web_sessions
WITH carts AS (
    SELECT *, event_type = 'cart' AND bool_or(event_type = 'product') OVER (PARTITION BY session_id ORDER BY step)
        AS is_cart
    FROM session_steps
),
purchases AS (
    SELECT *, event_type = 'purchase' AND bool_or(is_cart) OVER (PARTITION BY session_id ORDER BY step) AS is_purchase
    FROM carts
)
SELECT started_at::DATE AS session_date, web_sessions.traffic_source, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (event_type = 'product') AS viewed,
       count(DISTINCT session_id) FILTER (is_cart) AS carted,
       count(DISTINCT session_id) FILTER (is_purchase) AS purchased,
       count(DISTINCT session_id) FILTER (is_purchase) / count(DISTINCT session_id) AS conversion
FROM purchases JOIN web_sessions USING (session_id)
GROUP BY ALL
