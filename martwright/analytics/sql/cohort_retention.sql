-- uses: sold_lines
WITH lines AS (
    SELECT user_id, line_revenue,
           date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_date) AS month_offset, max(order_date) OVER () AS last_date
    FROM sold_lines
    WHERE user_id IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, max(last_date))))::INT AS month_offset
    FROM lines
    GROUP BY cohort_month
)
SELECT cohort_month, grid.month_offset, cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention, coalesce(sum(line_revenue::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM grid LEFT JOIN lines USING (cohort_month, month_offset)
GROUP BY cohort_month, grid.month_offset, cohort_size
