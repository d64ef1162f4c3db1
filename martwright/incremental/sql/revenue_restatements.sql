-- uses: incremental_daily_metrics
WITH builds AS (
    SELECT order_date, category,
           max(units_sold) FILTER (load_no = 1) AS old_units, max(units_sold) FILTER (load_no = 3) AS new_units,
           max(category_revenue) FILTER (load_no = 1) AS old_revenue,
           max(category_revenue) FILTER (load_no = 3) AS new_revenue
    FROM incremental_daily_metrics
    WHERE load_no <> 2 AND order_date < '2025-12-01'
    GROUP BY ALL
)
SELECT order_date, category,
       CASE WHEN old_units IS NULL THEN 'added' WHEN new_units IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_units, new_units, old_revenue, new_revenue
FROM builds
WHERE old_units IS DISTINCT FROM new_units
   OR round(old_revenue::DECIMAL(28, 6), 2) <> round(new_revenue::DECIMAL(28, 6), 2)
