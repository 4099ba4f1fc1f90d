WITH counts AS (
    SELECT pickup_location_id AS location_id, date_trunc('week', pickup_date)::DATE AS week,
           count(*) AS n
    FROM trips
    WHERE pickup_location_id IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT location_id, sum(n) / 52 AS baseline,
           DATE '2020-01-06' + 7 * unnest(range(25))::INTEGER AS week
    FROM counts
    WHERE counts.week BETWEEN DATE '2019-01-07' AND DATE '2019-12-30'
    GROUP BY location_id
), weeks AS (
    SELECT location_id, baseline, week, coalesce(n, 0) AS pickups, pickups < baseline / 2 AS low,
           lead(low) OVER (PARTITION BY location_id ORDER BY week) AS next_low
    FROM grid LEFT JOIN counts USING (location_id, week)
), dated AS (
    SELECT *, min(week) FILTER (low AND next_low) OVER (PARTITION BY location_id) AS collapse_week
    FROM weeks
)
SELECT location_id, baseline, min(pickups) AS trough_trips,
       first(week ORDER BY pickups, week) AS trough_week, collapse_week,
       min(week) FILTER (week > collapse_week AND NOT low AND NOT next_low) AS recovery_week
FROM dated
GROUP BY ALL
