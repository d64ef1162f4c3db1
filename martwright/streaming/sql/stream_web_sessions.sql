WITH seen AS (
    SELECT DISTINCT id, user_id, created_at FROM events_raw
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
),
openings AS (
    SELECT DISTINCT user_id, created_at AS first_event_at FROM seen
    QUALIFY coalesce(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at), INTERVAL 1 DAY)
        > INTERVAL 30 MINUTES
)
SELECT seen.user_id, first_event_at, max(created_at) AS last_event_at, count(*) AS event_count
FROM seen ASOF JOIN openings ON seen.user_id = openings.user_id AND created_at >= first_event_at
GROUP BY ALL
