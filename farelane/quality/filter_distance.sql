SELECT * FROM raw_trips WHERE trip_distance > 0 AND trip_distance <= 500 AND NOT isnan(trip_distance)
