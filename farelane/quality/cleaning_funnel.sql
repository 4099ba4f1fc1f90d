WITH outcomes AS (
    SELECT *,
           CASE WHEN pickup_ts IS NULL THEN 'time'
                WHEN total_amount IS NULL THEN 'total'
                WHEN coalesce(trip_distance, 0) <= 0 OR trip_distance > 500 OR isnan(trip_distance)
                THEN 'distance'
                WHEN coalesce(passenger_count, 0) NOT BETWEEN 1 AND 8 THEN 'passengers'
                WHEN total_amount < 0 THEN 'negative'
                ELSE 'kept' END AS outcome
    FROM parsed
)
SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (outcome = 'time') AS bad_pickup_time,
       count(*) FILTER (outcome = 'total') AS missing_total,
       count(*) FILTER (outcome = 'distance') AS bad_distance,
       count(*) FILTER (outcome = 'passengers') AS bad_passengers,
       count(*) FILTER (outcome = 'negative') AS negative_total,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       count(*) FILTER (outcome = 'kept' AND dropoff_ts IS NULL) AS kept_without_dropoff,
       count(*) FILTER (
           outcome = 'kept' AND
           fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount IS NULL
       ) AS kept_with_filled_amount
FROM outcomes
GROUP BY ALL
