SELECT trip_end, location_id, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count, min(source_file) AS first_file
FROM (
    SELECT 'pickup' AS trip_end, pickup_location_id AS location_id, source_file FROM raw_trips
    UNION ALL SELECT 'dropoff', dropoff_location_id, source_file FROM raw_trips
) ANTI JOIN city_zones USING (location_id)
GROUP BY ALL
