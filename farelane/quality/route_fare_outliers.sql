WITH fares AS (
    SELECT pickup_ts, pickup_location_id, dropoff_location_id, rate_code_id, trip_distance,
           (round(TRY_CAST(fare_amount::VARCHAR AS DECIMAL(30, 12)), 2) * 100)::BIGINT AS fare_cents
    FROM trips
    WHERE routed AND fare_amount > 0 AND fare_amount <= 1e9
)
SELECT *, count(*) OVER tariff AS group_trips,
       quantile_disc(fare_cents, 0.25) OVER tariff AS q1_cents,
       quantile_disc(fare_cents, 0.75) OVER tariff AS q3_cents
FROM fares
WINDOW tariff AS (PARTITION BY pickup_location_id, dropoff_location_id, rate_code_id)
QUALIFY group_trips >= 10 AND fare_cents > q3_cents + 3 * (q3_cents - q1_cents)
