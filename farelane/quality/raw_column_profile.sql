WITH cells AS (
    SELECT *,
           if(column_name IN ('pickup_text', 'dropoff_text', 'store_and_fwd_flag'),
              NULL, TRY_CAST(text AS DOUBLE)) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(DISTINCT CASE WHEN isnan(number) THEN NULL WHEN number = 0 THEN '0' ELSE text END)
           AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM cells
GROUP BY ALL
