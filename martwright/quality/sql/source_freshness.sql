-- uses: daily_arrivals
SELECT table_name, load_date, received AS rows_received, late AS late_rows,
       max(newest) OVER (PARTITION BY table_name ORDER BY load_date) AS newest_created_at,
       newest_created_at IS NULL OR newest_created_at < load_date AS stale
FROM daily_arrivals
