-- The delivered files with the names of their headers.
SELECT *, coalesce(
    [lower(trim(name, ' ')) FOR name IN string_split(regexp_replace(header_line, '^\x{FEFF}', ''), ',')], []
) AS header
FROM landing_files
