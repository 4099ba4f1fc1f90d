SELECT year, spring.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passenger_sum,
       count(*) / sum(count(*)) OVER (PARTITION BY year, spring.borough) AS origin_share
FROM spring LEFT JOIN city_zones d ON d.location_id = dropoff_location_id
GROUP BY 1, 2, 3
