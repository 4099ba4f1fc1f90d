SELECT year, month, ceil(trip_distance)::INTEGER AS up_to_miles, count(*) AS trip_count,
       trip_count / sum(trip_count) OVER bins AS share,
       sum(trip_count) OVER (bins ORDER BY up_to_miles) / sum(trip_count) OVER bins
           AS cumulative_share
FROM spring
GROUP BY year, month, up_to_miles
WINDOW bins AS (PARTITION BY year, month)
