WITH amounts AS (
    SELECT year, month, vendor_id,
           [if(abs(a) <= 1e9, (round(TRY_CAST(a::VARCHAR AS DECIMAL(30, 12)), 2) * 100)::BIGINT, NULL)
            FOR a IN [total_amount, fare_amount, extra, mta_tax, improvement_surcharge,
                      tip_amount, tolls_amount]] AS c
    FROM clean
), gaps AS (
    SELECT year, month, vendor_id, c[1] - c[2] - c[3] - c[4] - c[5] - c[6] - c[7] AS gap,
           count(*) OVER (PARTITION BY year, month, vendor_id, gap) AS frequency
    FROM amounts
)
SELECT year, month, vendor_id,
       count(*) FILTER (gap IS NULL) AS unchecked_trips,
       count(*) FILTER (gap = 0) AS balanced_trips,
       count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips,
       coalesce(sum(gap), 0)::BIGINT AS net_gap_cents,
       first(gap ORDER BY frequency DESC, gap) FILTER (gap <> 0) AS usual_gap_cents
FROM gaps
GROUP BY ALL
