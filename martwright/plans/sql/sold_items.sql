-- uses: sold_lines, dim_users, dim_products, dim_distribution_centers
SELECT order_item_id, order_id, order_date, user_id, country, traffic_source, product_id, category, brand,
       distribution_center_id, center_name, line_revenue, cost AS unit_cost
FROM sold_lines
LEFT JOIN dim_users USING (user_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_distribution_centers USING (distribution_center_id)
