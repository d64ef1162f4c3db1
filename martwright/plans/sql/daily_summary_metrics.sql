-- uses: sold_lines
SELECT order_date, count(DISTINCT order_id) AS daily_order_volume,
       sum(line_revenue::DECIMAL(28, 6))::DOUBLE AS daily_revenue
FROM sold_lines
GROUP BY ALL
