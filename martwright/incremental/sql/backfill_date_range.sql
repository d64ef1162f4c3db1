-- uses: incremental_daily_metrics
SELECT * EXCLUDE (load_no) FROM incremental_daily_metrics
WHERE load_no = if(order_date BETWEEN '2025-11-01' AND '2025-11-30', 3, 1)
