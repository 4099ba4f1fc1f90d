SELECT year, month, count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_sum,
       sum(trip_distance) AS distance_sum,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM clean
GROUP BY ALL
