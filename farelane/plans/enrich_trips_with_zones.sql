SELECT pickup_ts, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
       total_amount,
       p.borough AS pickup_borough, p.zone_name AS pickup_zone,
       p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
       d.service_zone AS dropoff_service_zone
FROM clean
LEFT JOIN city_zones p ON p.location_id = pickup_location_id
LEFT JOIN city_zones d ON d.location_id = dropoff_location_id
