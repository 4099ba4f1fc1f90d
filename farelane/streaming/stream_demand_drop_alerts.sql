SELECT borough, pickup_date AS alert_date,
       sum(trip_count) OVER (days ROWS 6 PRECEDING)::BIGINT AS trips_7d,
       sum(trip_count) OVER (days ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING)::BIGINT AS baseline_7d
FROM borough_days
WINDOW days AS (PARTITION BY borough ORDER BY pickup_date)
QUALIFY alert_date >= DATE '2019-02-04' AND baseline_7d >= 10 AND trips_7d < baseline_7d / 2
