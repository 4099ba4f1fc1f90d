SELECT year, month,
       row_number() OVER (
           routes ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
       )::INTEGER AS route_rank,
       pickup_location_id, dropoff_location_id,
       min(p.zone_name) AS pickup_zone, min(d.zone_name) AS dropoff_zone,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       count(*) / sum(count(*)) OVER routes AS share
FROM spring
LEFT JOIN city_zones p ON p.location_id = pickup_location_id
LEFT JOIN city_zones d ON d.location_id = dropoff_location_id
WHERE routed
GROUP BY year, month, pickup_location_id, dropoff_location_id
WINDOW routes AS (PARTITION BY year, month)
QUALIFY route_rank <= 20
