SELECT year, month, passenger_count, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance,
       avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total
FROM clean_records
WHERE origin = 'current'
GROUP BY ALL
