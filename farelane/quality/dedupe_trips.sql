SELECT * EXCLUDE (source_file), count(*) AS copies, min(source_file) AS first_file
FROM raw_trips
GROUP BY ALL
