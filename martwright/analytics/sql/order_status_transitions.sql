-- uses: fact_orders
WITH states AS (
    SELECT DISTINCT order_id, change_id, changed_at,
           CASE WHEN op = 'delete' THEN 'deleted' WHEN trim(status) <> '' THEN lower(trim(status)) ELSE 'unknown' END
               AS to_status
    FROM order_changes
),
steps AS (
    SELECT lag(to_status, 1, order_status) OVER life AS from_status, to_status,
           date_diff('microsecond', lag(changed_at) OVER life, changed_at) // 1000000 AS seconds
    FROM states LEFT JOIN fact_orders USING (order_id)
    WINDOW life AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT from_status, to_status, count(*) AS change_count,
       change_count / sum(change_count) OVER (PARTITION BY from_status) AS share,
       avg(seconds) FILTER (seconds > 0) / 3600 AS mean_hours
FROM steps
GROUP BY from_status, to_status
