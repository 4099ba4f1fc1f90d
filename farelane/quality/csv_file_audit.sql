WITH headers AS (
    SELECT file_name, (SELECT expected FROM trip_field_names) AS expected,
           [lower(trim(name, ' "')) FOR name IN string_split(header_line, ',')] AS found
    FROM source_files
    WHERE file_name LIKE '%.csv'
)
SELECT file_name,
       CASE WHEN found IS NULL THEN 'empty' WHEN found = expected THEN 'match'
            WHEN found[:17] = expected THEN 'extended'
            WHEN list_has_all(found, expected) THEN 'reordered'
            ELSE 'incomplete' END AS header_status,
       count(line_text) AS line_count,
       count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       count(*) FILTER (trim(line_text, ' ') <> '' AND len(fields) < len(found)) AS short_lines,
       count(*) FILTER (len(fields) > len(found)) AS long_lines,
       count(*) FILTER (line_text = header_line) AS repeated_headers
FROM headers LEFT JOIN csv_lines USING (file_name)
GROUP BY ALL
