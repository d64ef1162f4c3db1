-- uses: sold_lines, dim_products, daily_summary_metrics
SELECT order_date, category, count(DISTINCT order_id) AS category_order_volume, count(*) AS units_sold,
       sum(line_revenue::DECIMAL(28, 6))::DOUBLE AS category_revenue, daily_order_volume, daily_revenue
FROM sold_lines LEFT JOIN dim_products USING (product_id) JOIN daily_summary_metrics USING (order_date)
GROUP BY ALL
