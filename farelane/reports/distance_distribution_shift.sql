WITH gaps AS (
    SELECT month, trip_distance,
           count(*) FILTER (year = 2019) OVER whole AS trips_2019,
           count(*) FILTER (year = 2020) OVER whole AS trips_2020,
           abs(count(*) FILTER (year = 2019) OVER (whole ORDER BY trip_distance) * trips_2020
             - count(*) FILTER (year = 2020) OVER (whole ORDER BY trip_distance) * trips_2019) AS gap
    FROM spring
    WINDOW whole AS (PARTITION BY month)
)
SELECT month, trips_2019, trips_2020, gap / (trips_2019 * trips_2020) AS max_gap,
       trip_distance AS at_distance
FROM gaps
WHERE trips_2019 > 0 AND trips_2020 > 0
QUALIFY row_number() OVER (PARTITION BY month ORDER BY gap DESC, trip_distance) = 1
