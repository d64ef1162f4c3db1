-- uses: sold_lines, dim_users
SELECT grouping(traffic_source, gender, age_decade)::INT AS rolled_up, traffic_source, gender, age_decade,
       count(DISTINCT order_id) AS order_count, sum(line_revenue::DECIMAL(28, 6))::DOUBLE AS revenue,
       revenue / order_count AS mean_order_value
FROM sold_lines LEFT JOIN (SELECT *, (floor(age / 10) * 10)::INT AS age_decade FROM dim_users) USING (user_id)
GROUP BY CUBE (traffic_source, gender, age_decade)
HAVING count(*) > 0
