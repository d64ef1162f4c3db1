WITH sightings AS (
    SELECT file_id,
           row_number() OVER (PARTITION BY file_name, record_text ORDER BY landed_at, file_id, record_id) AS overall,
           row_number() OVER (PARTITION BY file_id, record_text ORDER BY record_id) AS in_file
    FROM landing_records JOIN landing_files USING (file_id)
)
SELECT file_id, file_name, count(overall) AS record_count, count(*) FILTER (overall = 1) AS new_count,
       count(*) FILTER (in_file = 1 AND overall > 1) AS redelivered_count,
       count(*) FILTER (in_file > 1) AS repeated_count
FROM landing_files LEFT JOIN sightings USING (file_id)
GROUP BY ALL
