-- uses: sold_lines, dim_products
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id, product_name,
           count(*) AS units_sold, sum(line_revenue::DECIMAL(28, 6)) AS amount
    FROM sold_lines JOIN dim_products USING (product_id)
    GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY round(amount, 2) DESC, product_id))::INT
           AS rank_no,
       product_id, product_name, units_sold, amount::DOUBLE AS revenue
FROM monthly
QUALIFY rank_no <= 10
