WITH ends AS (
    SELECT year, unnest([pickup_location_id, dropoff_location_id]) AS location_id,
           hour(unnest([pickup_ts, dropoff_ts]))::INTEGER AS hour, unnest([false, true]) AS arrives
    FROM spring
    WHERE routed AND seconds IS NOT NULL
)
SELECT year, location_id, hour,
       count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals,
       arrivals - departures AS net_arrivals,
       sum(net_arrivals) OVER (PARTITION BY year, location_id ORDER BY hour)::BIGINT AS running_net
FROM ends
GROUP BY 1, 2, 3
