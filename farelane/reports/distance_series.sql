SELECT 'Avg ' || year AS series, month, mean AS value FROM spring_means WHERE measure = 'distance'
UNION ALL
SELECT 'Median ' || year, month,
       round(quantile_disc(trip_distance, 0.5)::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE
FROM spring
GROUP BY year, month
