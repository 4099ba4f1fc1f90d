SELECT * EXCLUDE (origin, source_file, delivered_at), source_file, delivered_at
FROM clean_records
WHERE origin = 'current'
