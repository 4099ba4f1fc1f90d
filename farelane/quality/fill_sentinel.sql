SELECT * REPLACE (
    coalesce(trip_distance, -1) AS trip_distance,
    coalesce(passenger_count, -1) AS passenger_count
)
FROM raw_trips
