WITH placed AS (
    SELECT trips.*, trips.borough AS pickup_borough, arrival.borough AS dropoff_borough,
           date_trunc('hour', pickup_ts) AS pickup_hour
    FROM trips LEFT JOIN city_zones AS arrival ON arrival.location_id = dropoff_location_id
), by_zone_hour AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_hour, pickup_location_id, dropoff_location_id) >= 5
                  AS zone_hour
    FROM placed
), by_zone_day AS (
    SELECT *, zone_hour OR count(*) FILTER (NOT zone_hour)
                  OVER (PARTITION BY pickup_date, pickup_location_id, dropoff_location_id) >= 5 AS zone_day
    FROM by_zone_hour
), by_borough_day AS (
    SELECT *, zone_day OR count(*) FILTER (NOT zone_day)
                  OVER (PARTITION BY pickup_date, pickup_borough, dropoff_borough) >= 5 AS borough_day
    FROM by_zone_day
)
SELECT CASE WHEN zone_hour THEN 'zone_hour' WHEN zone_day THEN 'zone_day'
            WHEN borough_day THEN 'borough_day' ELSE 'borough_month' END AS level,
       CASE WHEN zone_hour THEN pickup_hour WHEN borough_day THEN pickup_date::TIMESTAMP
            ELSE date_trunc('month', pickup_ts)::TIMESTAMP END AS period_start,
       if(zone_day, pickup_location_id, NULL) AS pickup_location_id,
       if(zone_day, dropoff_location_id, NULL) AS dropoff_location_id,
       pickup_borough, dropoff_borough, passenger_count, trip_distance, total_amount
FROM by_borough_day
QUALIFY borough_day OR count(*) FILTER (NOT borough_day)
    OVER (PARTITION BY year, month, pickup_borough, dropoff_borough) >= 5
