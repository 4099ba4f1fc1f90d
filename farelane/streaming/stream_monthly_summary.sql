SELECT year, month, payment_type, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passenger_sum, avg(trip_distance) AS avg_distance,
       avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip
FROM clean
GROUP BY ALL
