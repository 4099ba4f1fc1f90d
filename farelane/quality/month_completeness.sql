WITH filed AS (
    SELECT *, try_strptime(regexp_extract(source_file, '(\d{4}-\d\d)\.csv$', 1), '%Y-%m') AS filed_in
    FROM clean_records
    WHERE origin = 'raw' AND pickup_ts::DATE BETWEEN DATE '2019-01-01' AND DATE '2020-06-30'
), arrivals AS (
    SELECT year, month,
           greatest(date_diff('month', make_date(year, month, 1), filed_in), 0)::INTEGER
               AS months_waited,
           count(*) AS trip_count,
           sum(if(abs(total_amount) <= 1e9,
                  round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 18)) * 100), 0))::BIGINT
               AS total_cents
    FROM filed
    WHERE filed_in IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(trip_count) OVER so_far / sum(trip_count) OVER whole AS trips_known,
       sum(total_cents) OVER so_far / nullif(sum(total_cents) OVER whole, 0) AS takings_known
FROM arrivals
WINDOW whole AS (PARTITION BY year, month),
       so_far AS (PARTITION BY year, month ORDER BY months_waited)
