WITH versions AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT source_file, delivered_at FROM redelivered_trips)
), replaced AS (
    SELECT old.* REPLACE (versions.delivered_at AS delivered_at)
    FROM versions JOIN (FROM raw_trips UNION ALL BY NAME FROM redelivered_trips) AS old
      ON old.source_file = versions.source_file AND old.delivered_at IS NOT DISTINCT FROM previous
), changed AS (
    SELECT false AS is_new, * FROM (FROM replaced EXCEPT ALL FROM redelivered_trips)
    UNION ALL
    SELECT true, * FROM (FROM redelivered_trips EXCEPT ALL FROM replaced)
), corrected AS (
    SELECT source_file, delivered_at,
           first(changed) FILTER (NOT is_new) AS a, first(changed) FILTER (is_new) AS b
    FROM changed
    GROUP BY source_file, delivered_at, vendor_id, pickup_text, dropoff_text,
             pickup_location_id, dropoff_location_id
    HAVING count(*) = 2 AND count(*) FILTER (is_new) = 1
), measures AS (
    SELECT source_file, delivered_at,
           unnest(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'improvement_surcharge',
                   'tip_amount', 'tolls_amount', 'total_amount']) AS field,
           unnest([a.trip_distance, a.fare_amount, a.extra, a.mta_tax, a.improvement_surcharge,
                   a.tip_amount, a.tolls_amount, a.total_amount]) AS was,
           unnest([b.trip_distance, b.fare_amount, b.extra, b.mta_tax, b.improvement_surcharge,
                   b.tip_amount, b.tolls_amount, b.total_amount]) AS became
    FROM corrected
), codes AS (
    SELECT source_file, delivered_at,
           unnest(['passenger_count', 'rate_code_id', 'store_and_fwd_flag', 'payment_type']) AS field,
           unnest([a.passenger_count IS DISTINCT FROM b.passenger_count,
                   a.rate_code_id IS DISTINCT FROM b.rate_code_id,
                   a.store_and_fwd_flag IS DISTINCT FROM b.store_and_fwd_flag,
                   a.payment_type IS DISTINCT FROM b.payment_type]) AS differs
    FROM corrected
)
SELECT source_file, delivered_at, field, count(*) AS corrected_rides,
       sum(became - was) FILTER (isfinite(became) AND isfinite(was)) AS net_change
FROM measures
WHERE was IS DISTINCT FROM became
GROUP BY ALL
UNION ALL
SELECT source_file, delivered_at, field, count(*), NULL FROM codes WHERE differs GROUP BY ALL
