WITH ranked AS (
    SELECT year, pickup_location_id, dropoff_location_id, count(*) AS n,
           row_number() OVER (
               PARTITION BY year ORDER BY n DESC, pickup_location_id, dropoff_location_id
           ) AS place
    FROM spring
    WHERE routed
    GROUP BY 1, 2, 3
)
SELECT pickup_location_id, dropoff_location_id,
       max(if(year = 2019, n, 0)) AS trips_2019, max(if(year = 2020, n, 0)) AS trips_2020,
       min(place) FILTER (year = 2019) AS rank_2019, min(place) FILTER (year = 2020) AS rank_2020,
       CASE WHEN rank_2019 <= 100 AND rank_2020 <= 100 THEN 'stayed'
            WHEN rank_2020 <= 100 THEN 'entered' ELSE 'left' END AS movement
FROM ranked
GROUP BY 1, 2
HAVING min(place) <= 100
