WITH shares AS (
    SELECT month, payment_type,
           count(*) FILTER (year = 2019) AS trips_2019,
           count(*) FILTER (year = 2020) AS trips_2020,
           trips_2019 / nullif(sum(trips_2019) OVER (PARTITION BY month), 0) AS share_2019,
           trips_2020 / nullif(sum(trips_2020) OVER (PARTITION BY month), 0) AS share_2020
    FROM spring
    GROUP BY month, payment_type
)
SELECT *, share_2020 / nullif(share_2019, 0) AS share_ratio FROM shares
