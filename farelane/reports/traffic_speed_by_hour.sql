SELECT borough, hour(pickup_ts)::INTEGER AS hour,
       count(*) FILTER (year = 2019) AS trips_2019,
       count(*) FILTER (year = 2020) AS trips_2020,
       sum(trip_distance) FILTER (year = 2019) / sum(seconds / 3600) FILTER (year = 2019) mph_2019,
       sum(trip_distance) FILTER (year = 2020) / sum(seconds / 3600) FILTER (year = 2020) mph_2020,
       mph_2020 / mph_2019 AS speed_ratio
FROM spring
WHERE seconds IS NOT NULL
GROUP BY 1, 2
