WITH splits AS (
    SELECT borough, pickup_date AS change_date,
           avg(trip_count) OVER earlier AS mean_before, avg(trip_count) OVER later AS mean_after,
           count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           days_before * var_pop(trip_count) OVER earlier
               + days_after * var_pop(trip_count) OVER later AS deviation
    FROM borough_days
    WINDOW earlier AS (
        PARTITION BY borough ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), later AS (
        PARTITION BY borough ORDER BY pickup_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT borough, change_date, mean_before, mean_after
FROM splits
WHERE days_before >= 14 AND days_after >= 14
QUALIFY row_number() OVER (PARTITION BY borough ORDER BY round(deviation, 8), change_date) = 1
