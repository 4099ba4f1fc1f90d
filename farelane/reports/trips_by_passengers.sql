SELECT year, month, passenger_count, year::VARCHAR AS series, count(*) AS trip_count
FROM spring
GROUP BY ALL
