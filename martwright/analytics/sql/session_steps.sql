-- The dated events of sessions, numbered in order.
-- uses: fact_events
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at_utc, event_id) AS step
FROM fact_events
WHERE session_id IS NOT NULL AND created_at_utc IS NOT NULL
