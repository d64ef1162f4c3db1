-- uses: staged_cells
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, max(frequency) AS top_count,
       (max(length(value)) FILTER (is_text))::INT AS max_length
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM staged_cells)
GROUP BY table_name, column_name
