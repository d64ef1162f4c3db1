-- uses: daily_commerce_metrics
SELECT * FROM daily_commerce_metrics
