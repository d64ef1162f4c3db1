-- uses: sold_lines
WITH buyers AS (
    SELECT user_id, ((SELECT max(order_date) FROM sold_lines) - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, round(sum(line_revenue::DECIMAL(28, 6)), 2)::DOUBLE AS monetary
    FROM sold_lines
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
