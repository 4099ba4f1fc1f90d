WITH days AS (
    SELECT pickup_date, count(pickup_ts) AS trip_count,
           if(count(*) OVER week = 7, avg(trip_count) OVER week, NULL) AS avg_7d
    FROM loaded_days LEFT JOIN loaded USING (pickup_date)
    GROUP BY pickup_date
    WINDOW week AS (ORDER BY pickup_date ROWS 6 PRECEDING)
)
SELECT *, lag(avg_7d, 364) OVER (ORDER BY pickup_date) AS baseline_7d,
       avg_7d / nullif(baseline_7d, 0) AS ratio
FROM days
