SELECT year(pickup_date)::INTEGER AS year, month(pickup_date)::INTEGER AS month,
       count(pickup_ts) AS trip_count,
       coalesce(sum(passenger_count), 0)::BIGINT AS passenger_sum,
       trip_count / count(DISTINCT pickup_date) AS trips_per_day,
       trip_count / nullif(lag(trip_count) OVER (ORDER BY min(pickup_date)), 0) AS ratio_to_previous
FROM loaded_days LEFT JOIN loaded USING (pickup_date)
GROUP BY 1, 2
