-- uses: headed_files
WITH pairs AS (
    SELECT file_id, file_name, header, lag(file_id) OVER deliveries AS previous_file_id,
           lag(header) OVER deliveries AS earlier
    FROM headed_files
    WHERE header_line IS NOT NULL
    WINDOW deliveries AS (PARTITION BY file_name ORDER BY landed_at, file_id)
    QUALIFY previous_file_id IS NOT NULL
),
places AS (
    SELECT DISTINCT file_id, file_name, previous_file_id, column_name,
           list_position(header, column_name) AS new_place, list_position(earlier, column_name) AS old_place
    FROM (SELECT *, unnest(header || earlier) AS column_name FROM pairs)
)
SELECT file_id, file_name, previous_file_id, column_name,
       CASE WHEN old_place IS NULL THEN 'added'
            WHEN new_place IS NULL THEN 'removed'
            WHEN count(old_place) OVER (PARTITION BY file_id ORDER BY new_place)
              <> count(new_place) OVER (PARTITION BY file_id ORDER BY old_place) THEN 'moved' END AS change_type
FROM places
QUALIFY change_type IS NOT NULL
