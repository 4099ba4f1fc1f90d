WITH counts AS (
    SELECT file_name, field, sign(value) * round(8 * ln(1 + abs(value))) AS bin,
           count(*) AS n, count(pickup_ts) AS trips
    FROM (
        SELECT source_file AS file_name, pickup_ts,
               COLUMNS(* EXCLUDE (origin, source_file, delivered_at, pickup_ts, dropoff_ts, year, month,
                                  pickup_text, dropoff_text, store_and_fwd_flag))::DOUBLE
        FROM parsed_records
        WHERE origin = 'csv'
    )
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (file_name, pickup_ts))))
    GROUP BY ALL
), shares AS (
    SELECT file_name, field, n,
           n / sum(n) OVER own_file AS here,
           nullif(sum(trips) OVER (PARTITION BY field) - sum(trips) OVER own_file, 0) AS other_trips,
           (sum(trips) OVER (PARTITION BY field, bin) - trips) / other_trips AS elsewhere
    FROM counts
    WINDOW own_file AS (PARTITION BY file_name, field)
), spreads AS (
    SELECT field, sum(sqrt(usual * (1 - usual))) AS spread
    FROM (
        SELECT field, sum(trips) / nullif(sum(sum(trips)) OVER (PARTITION BY field), 0) AS usual
        FROM counts GROUP BY field, bin
    )
    GROUP BY field
)
SELECT file_name, field, sum(n)::BIGINT AS row_count,
       1 - sum(if(here < elsewhere, here, elsewhere)) AS drift,
       max(spread) * sqrt(1 / sum(n) + 1 / max(other_trips)) / 2 AS noise,
       coalesce(drift > 0.3 + noise, false) AS is_suspect
FROM shares JOIN spreads USING (field)
GROUP BY file_name, field
