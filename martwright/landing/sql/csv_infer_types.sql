-- uses: headed_files, delivered_values
SELECT file_id, column_no::INT AS column_no, named.column_name, count(value) AS value_count,
       CASE WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d*)') AND as_bigint IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?')) THEN 'double'
            WHEN bool_and(as_date IS NOT NULL) THEN 'date'
            WHEN bool_and(as_time IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM headed_files)
    AS named
LEFT JOIN delivered_values USING (file_id, column_no)
GROUP BY ALL
