-- uses: sold_lines, dim_users
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END
           AS geo_level,
       country, state, city, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count,
       count(*) AS units_sold, sum(line_revenue::DECIMAL(28, 6))::DOUBLE AS revenue
FROM sold_lines LEFT JOIN dim_users USING (user_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
