SELECT year, vendor_id, rate_code_id, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passenger_sum, avg(trip_distance) AS avg_distance
FROM spring
GROUP BY ALL
