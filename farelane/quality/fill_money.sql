SELECT * REPLACE (
    coalesce(fare_amount, 0) AS fare_amount,
    coalesce(extra, 0) AS extra,
    coalesce(mta_tax, 0) AS mta_tax,
    coalesce(improvement_surcharge, 0) AS improvement_surcharge,
    coalesce(tip_amount, 0) AS tip_amount,
    coalesce(tolls_amount, 0) AS tolls_amount
)
FROM raw_trips
