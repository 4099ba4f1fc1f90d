SELECT year::VARCHAR AS series, month, passenger_count, count(*) AS trip_count
FROM spring
GROUP BY ALL
