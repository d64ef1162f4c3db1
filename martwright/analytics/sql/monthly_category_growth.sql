-- uses: daily_commerce_metrics
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, sum(units_sold)::BIGINT AS units_sold,
           sum(category_revenue::DECIMAL(28, 6)) AS amount
    FROM daily_commerce_metrics
    GROUP BY ALL
)
SELECT this.order_month, this.category, this.units_sold, this.amount::DOUBLE AS revenue,
       if(round(total, 2) <> 0, revenue / total, NULL) AS revenue_share, previous.amount::DOUBLE AS previous_revenue,
       if(round(previous.amount, 2) <> 0, revenue / previous_revenue, NULL) AS growth_factor
FROM (SELECT *, sum(amount) OVER (PARTITION BY order_month) AS total FROM monthly) AS this
LEFT JOIN monthly AS previous
    ON previous.category IS NOT DISTINCT FROM this.category
   AND previous.order_month = this.order_month - INTERVAL 1 MONTH
