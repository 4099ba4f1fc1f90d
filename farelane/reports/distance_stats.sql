SELECT year, month, mean AS avg_distance, median_distance
FROM spring_means JOIN (
    SELECT year, month,
           round(quantile_disc(trip_distance, 0.5)::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE
               AS median_distance
    FROM spring
    GROUP BY ALL
) USING (year, month)
WHERE measure = 'distance'
