WITH current_records AS (
    SELECT DISTINCT * EXCLUDE (origin, source_file, delivered_at)
    FROM parsed_records WHERE origin = 'current'
), uncancelled AS (
    SELECT * FROM current_records
    QUALIFY total_amount = 0 OR NOT isfinite(total_amount)
        OR row_number() OVER (
            PARTITION BY vendor_id, pickup_text, dropoff_text, pickup_location_id,
                         dropoff_location_id, total_amount
            ORDER BY passenger_count NULLS FIRST, trip_distance NULLS FIRST, rate_code_id NULLS FIRST,
                     store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST,
                     extra NULLS FIRST, mta_tax NULLS FIRST, improvement_surcharge NULLS FIRST,
                     tip_amount NULLS FIRST, tolls_amount NULLS FIRST
        ) > count(*) FILTER (total_amount < 0) OVER (
            PARTITION BY vendor_id, pickup_text, dropoff_text, pickup_location_id,
                         dropoff_location_id, abs(total_amount)
        )
)
SELECT * REPLACE (
    coalesce(fare_amount, 0) AS fare_amount,
    coalesce(extra, 0) AS extra,
    coalesce(mta_tax, 0) AS mta_tax,
    coalesce(improvement_surcharge, 0) AS improvement_surcharge,
    coalesce(tip_amount, 0) AS tip_amount,
    coalesce(tolls_amount, 0) AS tolls_amount
)
FROM uncancelled
WHERE pickup_ts IS NOT NULL
  AND trip_distance > 0 AND trip_distance <= 500 AND NOT isnan(trip_distance)
  AND passenger_count BETWEEN 1 AND 8
  AND (total_amount >= 0 OR isnan(total_amount))
