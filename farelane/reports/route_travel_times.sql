SELECT pickup_location_id, dropoff_location_id, (hour(pickup_ts) // 6 * 6)::INTEGER AS from_hour,
       count(*) AS trip_count,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds,
       p95_seconds / median_seconds AS delay_ratio
FROM trips
WHERE routed AND seconds IS NOT NULL
GROUP BY 1, 2, 3
