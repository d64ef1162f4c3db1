-- uses: daily_commerce_metrics
SELECT DISTINCT ON (order_date) order_date, category, category_revenue
FROM daily_commerce_metrics
ORDER BY order_date, round(category_revenue::DECIMAL(28, 6), 2) DESC, category
