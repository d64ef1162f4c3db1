-- uses: daily_summary_metrics
SELECT * FROM daily_summary_metrics AS tile (order_date, "Toplam Sipariş", "Net Ciro ($)")
QUALIFY rank() OVER (ORDER BY order_date DESC) <= 10
