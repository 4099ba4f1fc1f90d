WITH hours AS (
    SELECT pickup_date, unnest(range(24))::INTEGER AS hour
    FROM loaded_days
    WHERE month(pickup_date) BETWEEN 2 AND 6
), counts AS (
    SELECT year(hours.pickup_date)::INTEGER AS year, isodow(hours.pickup_date)::INTEGER AS weekday,
           hour, count(pickup_ts) AS trip_count,
           trip_count / count(DISTINCT hours.pickup_date) AS trips_per_day
    FROM hours LEFT JOIN spring ON hours.pickup_date = spring.pickup_date AND hour = hour(pickup_ts)
    GROUP BY 1, 2, 3
)
SELECT *, trip_count / nullif(sum(trip_count) OVER (PARTITION BY year), 0) AS share FROM counts
