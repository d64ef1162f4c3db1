-- The records of listed files with their unquoted fields.
-- uses: headed_files
SELECT *,
       regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
       [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields,
       well_quoted AND len(fields) = len(header) AS well_formed
FROM landing_records JOIN headed_files USING (file_id)
