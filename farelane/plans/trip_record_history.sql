WITH received AS (
    SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM redelivered_trips
), versions AS (
    SELECT *, row_number() OVER in_order AS version, lead(delivered_at) OVER in_order AS replaced_at
    FROM (SELECT source_file, delivered_at FROM received UNION SELECT source_file, NULL FROM received)
    WINDOW in_order AS (PARTITION BY source_file ORDER BY delivered_at NULLS FIRST)
), counted AS (
    SELECT received.source_file, version, count(*) AS copies,
           struct_pack(vendor_id, pickup_text, dropoff_text, passenger_count, trip_distance,
                       pickup_location_id, dropoff_location_id, rate_code_id, store_and_fwd_flag,
                       payment_type, fare_amount, extra, mta_tax, improvement_surcharge,
                       tip_amount, tolls_amount, total_amount) AS record
    FROM received JOIN versions
      ON received.source_file = versions.source_file
     AND received.delivered_at IS NOT DISTINCT FROM versions.delivered_at
    GROUP BY ALL
), runs AS (
    SELECT source_file, record, copies, run, min(version) AS first, max(version) AS last
    FROM (
        SELECT *, version - row_number() OVER (PARTITION BY source_file, record, copies ORDER BY version) AS run
        FROM counted
    )
    GROUP BY ALL
)
SELECT runs.source_file, unnest(record), copies,
       opening.delivered_at AS valid_from, closing.replaced_at AS valid_to
FROM runs
JOIN versions AS opening ON opening.source_file = runs.source_file AND opening.version = first
JOIN versions AS closing ON closing.source_file = runs.source_file AND closing.version = last
