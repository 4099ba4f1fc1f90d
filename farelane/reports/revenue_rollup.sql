WITH amounts AS (
    SELECT year, month, borough,
           [if(abs(a) <= 1e9, (round(TRY_CAST(a::VARCHAR AS DECIMAL(30, 12)), 2) * 100)::BIGINT, 0)
            FOR a IN [fare_amount, tip_amount, tolls_amount, total_amount]] AS cents
    FROM trips
)
SELECT ['borough', 'month', 'year', 'all'][1 + bit_count(grouping(year, month, borough))] AS level,
       year, month, borough, count(*) AS trip_count,
       sum(cents[1])::BIGINT AS fare_cents, sum(cents[2])::BIGINT AS tip_cents,
       sum(cents[3])::BIGINT AS tolls_cents, sum(cents[4])::BIGINT AS total_cents
FROM amounts
GROUP BY ROLLUP (year, month, borough)
HAVING count(*) > 0
