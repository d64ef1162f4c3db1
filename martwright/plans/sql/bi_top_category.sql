-- uses: daily_top_category
SELECT * FROM daily_top_category AS tile (order_date, "Günün Lider Kategorisi", "Elde Edilen Ciro ($)")
QUALIFY rank() OVER (ORDER BY order_date DESC) <= 10
