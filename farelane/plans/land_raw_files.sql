WITH files AS (
    SELECT file_name,
           coalesce(strlen(header_line) + 1 + coalesce(sum(strlen(line_text) + 1), 0), 0)::BIGINT
               AS size_bytes,
           count(*) FILTER (header_line IS NOT NULL AND trim(line_text, ' ') <> '') AS landed_lines
    FROM source_files LEFT JOIN source_lines USING (file_name)
    GROUP BY file_name, header_line
)
SELECT file_name,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
            ELSE 'landed' END AS status,
       size_bytes, round(size_bytes / 1048576, 1) AS size_mib, landed_lines
FROM load_manifest LEFT JOIN files USING (file_name)
