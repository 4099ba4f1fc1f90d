SELECT year, month, payment_type, payment_label, count(*) AS trip_count
FROM clean_records LEFT JOIN payment_labels USING (payment_type)
WHERE origin = 'csv' AND source_file IN (SELECT file_name FROM load_manifest)
  AND year IN (2019, 2020) AND month BETWEEN 2 AND 6
GROUP BY ALL
