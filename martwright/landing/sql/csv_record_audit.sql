-- uses: split_records
SELECT file_id, listed.file_name, count(record_id) AS record_count, count(*) FILTER (well_formed) AS well_formed_count,
       count(*) FILTER (NOT well_quoted) AS bad_quote_count,
       count(*) FILTER (well_quoted AND NOT well_formed) AS bad_width_count
FROM landing_files AS listed LEFT JOIN split_records USING (file_id)
GROUP BY ALL
