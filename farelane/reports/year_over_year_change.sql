WITH measured AS (
    UNPIVOT (
        SELECT year, month, count(*)::DOUBLE AS trips, sum(passenger_count)::DOUBLE AS passengers,
               sum(trip_distance) AS miles, avg(trip_distance) AS mean_distance,
               avg(tip_amount) FILTER (isfinite(tip_amount)) AS mean_tip,
               avg(total_amount) FILTER (isfinite(total_amount)) AS mean_total
        FROM spring
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (year, month)) INTO NAME metric VALUE amount
), grid AS (
    SELECT range::INTEGER AS month,
           unnest(['trips', 'passengers', 'miles', 'mean_distance', 'mean_tip', 'mean_total']) metric,
           unnest([0, 0, 0, NULL, NULL, NULL]) AS if_none
    FROM range(2, 7)
)
SELECT month, metric,
       coalesce(max(amount) FILTER (year = 2019), if_none) AS value_2019,
       coalesce(max(amount) FILTER (year = 2020), if_none) AS value_2020,
       value_2020 / nullif(value_2019, 0) AS ratio
FROM grid LEFT JOIN measured USING (month, metric)
GROUP BY month, metric, if_none
