-- uses: headed_files, delivered_values
WITH required AS (
    SELECT replace(table_name, '_raw', '.csv') AS file_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name LIKE '%\_raw' ESCAPE '\' AND column_name NOT IN ('received_at', 'street_address', 'postal_code')
)
SELECT file_id, listed.file_name, column_name, list_contains(header, column_name) AS present,
       count(value) FILTER (first_of_name AND CASE data_type
           WHEN 'BIGINT' THEN as_bigint IS NULL
           WHEN 'INTEGER' THEN try_cast(as_bigint AS INTEGER) IS NULL
           WHEN 'DOUBLE' THEN as_double IS NULL
           WHEN 'TIMESTAMP' THEN as_time IS NULL
       END) AS bad_value_count,
       present AND bad_value_count = 0 AS ok
FROM headed_files AS listed JOIN required USING (file_name) LEFT JOIN delivered_values USING (file_id, column_name)
GROUP BY file_id, listed.file_name, column_name, header
