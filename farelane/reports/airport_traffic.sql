WITH ends AS (
    SELECT year, month, trip_distance, month_trips,
           unnest([pickup_location_id, dropoff_location_id]) AS location_id,
           unnest(['from', 'to']) AS direction
    FROM (SELECT *, count(*) OVER (PARTITION BY year, month) AS month_trips FROM loaded)
)
SELECT year, month, location_id, direction, zone_name, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance, count(*) / min(month_trips) AS share_of_month
FROM ends JOIN city_zones USING (location_id)
WHERE service_zone = 'Airport'
GROUP BY ALL
