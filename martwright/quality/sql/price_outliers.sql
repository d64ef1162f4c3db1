-- uses: sold_lines, dim_products
SELECT order_item_id, order_date, product_id, line_revenue, retail_price,
       CASE WHEN line_revenue < 0 THEN 'negative' WHEN line_revenue = 0 THEN 'free' ELSE 'above_retail' END AS reason
FROM sold_lines LEFT JOIN dim_products USING (product_id)
WHERE line_revenue <= 0 OR (retail_price > 0 AND line_revenue > 3 * retail_price)
