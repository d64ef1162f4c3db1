-- uses: session_steps
SELECT session_id, first(user_id ORDER BY step) FILTER (user_id IS NOT NULL) AS user_id,
       first(traffic_source ORDER BY step) AS traffic_source,
       min(created_at_utc) AS started_at, max(created_at_utc) AS ended_at, count(*) AS event_count,
       count(DISTINCT product_id) FILTER (event_type = 'product') AS products_viewed,
       last(event_type ORDER BY step) AS exit_event, bool_or(event_type = 'purchase') AS purchased
FROM session_steps
GROUP BY session_id
