WITH labelled AS (
    SELECT year,
           unnest(['borough', 'time_of_day', 'day_type', 'distance', 'party', 'payment']) AS dimension,
           unnest([
               borough,
               ['night', 'morning', 'afternoon', 'evening'][hour(pickup_ts) // 6 + 1],
               if(isodow(pickup_ts) <= 5, 'weekday', 'weekend'),
               CASE WHEN trip_distance > 10 THEN 'over 10 miles'
                    WHEN trip_distance > 3 THEN '3 to 10 miles'
                    WHEN trip_distance > 1 THEN '1 to 3 miles' ELSE 'up to 1 mile' END,
               if(passenger_count > 1, 'group', 'alone'),
               payment_label
           ]) AS segment
    FROM spring LEFT JOIN payment_labels USING (payment_type)
), segments AS (
    SELECT dimension, segment,
           count(*) FILTER (year = 2019) AS trips_2019, count(*) FILTER (year = 2020) AS trips_2020
    FROM labelled
    GROUP BY ALL
)
SELECT *,
       trips_2020 / nullif(trips_2019, 0) AS ratio,
       (trips_2020 - trips_2019) / nullif(sum(trips_2020 - trips_2019) OVER city, 0)
           AS share_of_change,
       trips_2020 - trips_2019 * sum(trips_2020) OVER city / nullif(sum(trips_2019) OVER city, 0)
           AS excess_trips
FROM segments
WINDOW city AS (PARTITION BY dimension)
