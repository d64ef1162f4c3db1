-- uses: headed_files, split_records, delivered_values
WITH deliveries AS (
    SELECT column_name, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
    FROM (SELECT delivery_date, unnest(header) AS column_name FROM headed_files WHERE file_name = 'users.csv')
    WHERE column_name <> ''
    GROUP BY ALL
)
SELECT column_name, first_delivery, last_delivery,
       (SELECT count(*) FROM split_records WHERE file_name = 'users.csv' AND well_formed) AS row_count,
       count(value) AS filled_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value
FROM deliveries LEFT JOIN (FROM delivered_values WHERE file_name = 'users.csv' AND first_of_name) USING (column_name)
GROUP BY column_name, first_delivery, last_delivery
