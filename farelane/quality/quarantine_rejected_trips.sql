SELECT * EXCLUDE (pickup_ts, dropoff_ts, year, month),
       concat_ws(',',
           if(pickup_ts IS NULL, 'bad_pickup_time', NULL),
           if(total_amount IS NULL, 'missing_total', NULL),
           if(trip_distance > 0 AND trip_distance <= 500 AND NOT isnan(trip_distance),
              NULL, 'bad_distance'),
           if(passenger_count BETWEEN 1 AND 8, NULL, 'bad_passengers'),
           if(total_amount < 0, 'negative_total', NULL)
       ) AS reasons
FROM parsed
WHERE reasons <> ''
