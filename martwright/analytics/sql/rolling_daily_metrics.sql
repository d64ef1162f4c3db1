-- uses: sold_lines
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today FROM sold_lines
),
recent AS (
    SELECT today, today - order_date AS age, order_id, user_id, line_revenue::DECIMAL(28, 6) AS amount
    FROM calendar LEFT JOIN sold_lines ON order_date BETWEEN today - 31 AND today
)
SELECT today AS order_date, sum(if(age = 0, amount, 0))::DOUBLE AS daily_revenue,
       sum(if(age < 7, amount, 0))::DOUBLE AS revenue_7d, sum(if(age < day(today), amount, 0))::DOUBLE AS revenue_mtd,
       count(DISTINCT order_id) FILTER (age < 7) AS orders_7d, count(DISTINCT user_id) FILTER (age < 28) AS buyers_28d
FROM recent
GROUP BY today
