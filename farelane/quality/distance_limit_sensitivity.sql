SELECT year, month, limit_miles,
       count(*) FILTER (trip_distance <= limit_miles) AS kept_trips,
       count(*) FILTER (trip_distance > limit_miles) AS dropped_trips,
       avg(trip_distance) FILTER (trip_distance <= limit_miles) AS avg_distance
FROM (SELECT *, unnest([10, 25, 50, 100, 500]) AS limit_miles FROM parsed)
WHERE trip_distance > 0 AND NOT isnan(trip_distance)
  AND passenger_count BETWEEN 1 AND 8 AND (total_amount >= 0 OR isnan(total_amount))
  AND year IN (2019, 2020) AND month BETWEEN 2 AND 6
GROUP BY ALL
