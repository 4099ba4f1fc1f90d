WITH medians AS (
    SELECT pickup_location_id, dropoff_location_id, quantile_disc(seconds, 0.5) AS route_seconds
    FROM trips
    GROUP BY ALL
), guesses AS (
    SELECT pickup_ts, dropoff_text, pickup_location_id, dropoff_location_id,
           if(dropoff_text ~ '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$',
              try_strptime(dropoff_text, '%Y-%m-%dT%H:%M:%S'), NULL) AS by_text,
           pickup_ts + to_seconds(route_seconds) AS by_route,
           pickup_ts + to_seconds((SELECT quantile_disc(seconds, 0.5) FROM trips)) AS by_all
    FROM clean LEFT JOIN medians USING (pickup_location_id, dropoff_location_id)
    WHERE dropoff_ts IS NULL
)
SELECT * EXCLUDE (by_text, by_route, by_all), coalesce(by_text, by_route, by_all) AS dropoff_ts,
       CASE WHEN by_text IS NOT NULL THEN 'parsed' WHEN by_route IS NOT NULL THEN 'route'
            WHEN by_all IS NOT NULL THEN 'overall' ELSE 'none' END AS method
FROM guesses
