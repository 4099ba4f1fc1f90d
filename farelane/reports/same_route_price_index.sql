WITH routes AS (
    SELECT month, pickup_location_id, dropoff_location_id,
           count(*) FILTER (year = 2019) AS n0, avg(fare_amount) FILTER (year = 2019) AS fare0,
           count(*) FILTER (year = 2020) AS n1, avg(fare_amount) FILTER (year = 2020) AS fare1
    FROM spring
    WHERE routed AND isfinite(fare_amount) AND fare_amount > 0
    GROUP BY ALL
)
SELECT month, count(*) AS routes, sum(n0)::BIGINT AS trips_2019, sum(n1)::BIGINT AS trips_2020,
       (sum(n1 * fare1) / sum(n1)) / (sum(n0 * fare0) / sum(n0)) AS fare_ratio,
       sum(n0 * fare1) / sum(n0 * fare0) AS price_index,
       fare_ratio / price_index AS mix_index
FROM routes
WHERE n0 > 0 AND n1 > 0
GROUP BY month
