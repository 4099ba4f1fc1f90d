WITH gaps AS (
    SELECT *,
           pickup_ts - lag(pickup_ts) OVER (PARTITION BY pickup_location_id ORDER BY pickup_ts) AS gap
    FROM clean
    WHERE pickup_location_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap >= INTERVAL 30 MINUTES)
               OVER (PARTITION BY pickup_location_id ORDER BY pickup_ts) AS spell
    FROM gaps
)
SELECT pickup_location_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_sum
FROM numbered
GROUP BY pickup_location_id, spell
