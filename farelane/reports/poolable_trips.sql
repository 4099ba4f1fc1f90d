WITH pools AS (
    SELECT year, month, count(*) AS parties, (sum(passenger_count) + 3) // 4 AS cabs,
           avg(trip_distance) AS miles
    FROM spring
    WHERE routed AND passenger_count <= 2
    GROUP BY year, month, pickup_location_id, dropoff_location_id,
             time_bucket(INTERVAL 15 MINUTES, pickup_ts)
)
SELECT year, month, sum(parties)::BIGINT AS small_party_trips,
       coalesce(sum(parties) FILTER (parties > 1), 0)::BIGINT AS pooled_trips,
       sum(parties - cabs)::BIGINT AS rides_saved,
       sum((parties - cabs) * miles) AS miles_saved,
       rides_saved / small_party_trips AS share_saved
FROM pools
GROUP BY year, month
