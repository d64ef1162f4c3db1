-- uses: daily_commerce_metrics
SELECT * FROM (
    SELECT order_date, category, units_sold, category_revenue FROM daily_commerce_metrics
    QUALIFY rank() OVER (ORDER BY order_date DESC, category_revenue DESC, category) <= 10
) AS tile (order_date, "Kategori", "Satılan Ürün Adedi", "Kategori Cirosu ($)")
